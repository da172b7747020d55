"""Domain jobs.

Each subpackage holds the transforms of one domain (``DataFrame`` in,
``DataFrame`` out, no I/O) and the jobs that run them over a folder of input
tables, writing their stages to the lake in the shared folder.

* ``flights``  type, reconcile, date, rank and flag two flight feeds
* ``apps``     clean app listings and reviews, per-app sentiment (batch and stream)
* ``fleet``    decode car sensor messages, enrich, alert, generate readings
* ``feeds``    split saved API pages (taxi trips, stock bars) into records
* ``quality``  quarantine and reject reports across domains
"""
