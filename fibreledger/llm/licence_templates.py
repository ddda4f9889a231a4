"""Default licence text and notice templates for licence scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    licence: str
    category: str
    text: str


# Maps each SPDX identifier to its category and the licence names used in one-line notices.
LICENCES = {
    "MIT": ("permissive", ["the MIT License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, Version 2.0"]),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2", "the GPLv2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3", "the GPLv3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "CC-BY-4.0": (
        "permissive",
        ["a Creative Commons Attribution 4.0 International License"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["a Creative Commons Attribution-ShareAlike 4.0 International License"],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        ["a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        ["a Creative Commons Attribution-NonCommercial 4.0 International License"],
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        [
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
        ],
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        [
            "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
        ],
    ),
    "CC0-1.0": ("public-domain", ["CC0 1.0 Universal"]),
    "Unlicense": ("public-domain", ["the Unlicense"]),
}

NOTICE_PREFIXES = ("Licensed", "This work is licensed")

# Standard text for short licences and standard headers for long ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

APACHE_TEXT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MPL_TEXT = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_TEXT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

UNLICENSE_TEXT = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

LICENCE_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": BSD_TEXT.format(third_clause=""),
    "BSD-3-Clause": BSD_TEXT.format(third_clause=BSD_THIRD_CLAUSE),
    "Apache-2.0": APACHE_TEXT,
    "MPL-2.0": MPL_TEXT,
    "LGPL-2.1": GNU_TEXT.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": GNU_TEXT.format(kind="Lesser General", version="3"),
    "GPL-2.0": GNU_TEXT.format(kind="General", version="2"),
    "GPL-3.0": GNU_TEXT.format(kind="General", version="3"),
    "AGPL-3.0": GNU_TEXT.format(kind="Affero General", version="3"),
    "Unlicense": UNLICENSE_TEXT,
}


def build_standard_templates() -> list[LicenceTemplate]:
    """Build templates for each licence's text, SPDX tag and one-line notices, plus "All rights reserved"."""
    templates = [
        LicenceTemplate("All-Rights-Reserved", "restricted", "All rights reserved.")
    ]
    for licence, (category, names) in LICENCES.items():
        notices = [
            f"{prefix} under {name}."
            for name in (licence, *names)
            for prefix in NOTICE_PREFIXES
        ]
        texts = [
            LICENCE_TEXTS.get(licence),
            f"SPDX-License-Identifier: {licence}",
            *notices,
        ]
        templates += [
            LicenceTemplate(licence, category, text) for text in texts if text
        ]
    return templates
