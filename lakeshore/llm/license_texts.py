"""Texts of common licenses and the notices that name them.

Public license wording, as published by each license's steward.  A name may have
several templates; any of them names the license.  Words in braces tell a license
from others with nearly the same wording.
"""

from __future__ import annotations

from collections.abc import Iterator

_BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""

_ENDORSE = """Neither the name of the copyright holder nor the names of its
   contributors may be used to {endorse or promote products derived} from this
   software without specific prior written permission."""

#: License, its name after "GNU", version, and what the notice calls the work.
_GNU = (
    ("GPL-2.0", "General", "2", "program"),
    ("GPL-3.0", "General", "3", "program"),
    ("LGPL-2.0", "Library General", "2", "library"),
    ("LGPL-2.1", "Lesser General", "2.1", "library"),
    ("LGPL-3.0", "Lesser General", "3", "program"),
    ("AGPL-3.0", "Affero General", "3", "program"),
)


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for name, kind, version, work in _GNU:
        yield name, f"This work is licensed under the {{GNU {kind} Public License, version {version}}}."
        yield (
            name,
            f"""This {work} is free software: you can redistribute it and/or modify
it under the terms of the {{GNU {kind} Public License}} as published by
the Free Software Foundation, either {{version {version} of the License}}, or
(at your option) any later version.

This {work} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {kind} Public License for more details.""",
        )


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for version, region in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
            title = "-".join(words[part] for part in kind.split("-"))
            if version != "4.0":
                title = title.replace("NoDerivatives", "NoDerivs")
            yield f"CC-{kind}-{version}", f"Licensed under {{CC {kind} {version}}}."
            yield (
                f"CC-{kind}-{version}",
                f"This work is licensed under a {{Creative Commons {title} {version}}} {region} License.",
            )


LICENSE_TEXTS: tuple[tuple[str, str], ...] = (
    ("MIT", "Released under the {MIT License}."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and {this permission notice shall be included} in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    ),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD}\n\n3. {_ENDORSE}"),
    (
        "BSD-4-Clause",
        f"""{_BSD}

3. {{All advertising materials mentioning features}} or use of this software must
   display the following acknowledgement: This product includes software
   developed by the copyright holder.

4. {_ENDORSE}""",
    ),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    (
        "Apache-2.0",
        """Licensed under the {Apache License, Version 2.0} (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    ),
    *_gnu_notices(),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the {Mozilla Public
License, v. 2.0}. If a copy of the MPL was not distributed with this file, You can
obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    ("MPL-2.0", "Licensed under the {Mozilla Public License, Version 2.0}."),
    ("EPL-1.0", "Licensed under the {Eclipse Public License, Version 1.0}."),
    ("EPL-2.0", "Licensed under the {Eclipse Public License, Version 2.0}."),
    (
        "BSL-1.0",
        """Distributed under the {Boost} Software {License, Version 1.0}. (See accompanying
file LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt)""",
    ),
    (
        "Unlicense",
        """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.""",
    ),
    ("CC0-1.0", "Licensed under {CC0 1.0}."),
    ("CC0-1.0", "Creative Commons {CC0 1.0 Universal}"),
    *_creative_commons_notices(),
)
