"""The built-in catalog of license texts and notices, keyed by SPDX identifier."""

import json
from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Full texts of short licenses and standard headers of long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without
specific prior written permission."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

TEXTS = {
    "MIT": MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Zlib": _ZLIB,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# License names and opening phrases used to generate titles and one-line notices.
_NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Zlib": ["zlib License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
}
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_COMMONS_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_SUBJECTS = ["", "This work is", "This project is", "This software is"]
_VERBS = ["licensed", "released", "distributed"]


def load_license_catalog(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` for each built-in variant. Add rows to extend the catalog."""
    catalog_json = json.dumps(
        [{"license": name, "text": text} for name, text in _generate_license_variants()]
    )
    entries = F.from_json(
        F.lit(catalog_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(entries))


def _generate_license_variants() -> Iterator[tuple[str, str]]:
    """Yield (SPDX id, text) for titled and untitled texts, GNU headers, SPDX tags and notices."""
    yield from TEXTS.items()
    names = dict(_NAMES)
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            stem, titles = f"{family}-{float(version)}", [
                f"{name}, version ",
                f"{family}v",
            ]
            names[f"{stem}-only"] = [f"{title}{version}" for title in titles]
            names[f"{stem}-or-later"] = [
                f"{title}{version} or later" for title in titles
            ]
            for work in ("program", "library"):
                yield f"{stem}-or-later", _GNU_HEADER.format(
                    work=work, name=name, version=version
                )
    for terms in _COMMONS_LICENSES:
        full_terms = "-".join(_COMMONS_TERMS[term] for term in terms.split("-"))
        names[f"CC-{terms}-4.0"] = [
            f"Creative Commons {full_terms} 4.0 International License"
        ]

    for spdx_id, titles in names.items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        articles = ["the", "a"] if spdx_id.startswith("CC-") else ["the", ""]
        titles = [f"{article} {title}" for article, title in product(articles, titles)]
        if spdx_id in TEXTS:
            yield from ((spdx_id, f"{title}\n{TEXTS[spdx_id]}") for title in titles)
        for subject, verb, title in product(_SUBJECTS, _VERBS, [spdx_id, *titles]):
            yield spdx_id, f"{subject} {verb} under {title}"
