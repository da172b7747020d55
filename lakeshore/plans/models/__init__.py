"""Car model catalogue: stream a dealer's CSV files to a topic as JSON, and
land the topic as Parquet with camel-case columns."""

from lakeshore.plans.models.streams import (
    MODEL_FILE_SCHEMA,
    LANDED_COLUMNS,
    land_models,
    publish_model_files,
    read_landed_models,
)

__all__ = ["LANDED_COLUMNS", "MODEL_FILE_SCHEMA", "land_models", "publish_model_files", "read_landed_models"]
