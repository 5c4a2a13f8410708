"""Default license definitions for license scanning, listed by SPDX identifier."""

# License usage categories, ordered from least to most restrictive.
USAGE_CATEGORIES = ("permissive", "copyleft", "restricted", "proprietary")

# Officially published text of short licenses and standard headers.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_THIRD_TERM = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the
License, or (at your option) any later version.
"""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

# Fingerprints of long official license texts: the prefix, length and SHA-256 of the canonical form.
# Use ``licenses.compute_fingerprints`` to generate these from a text.
OFFICIAL_TEXTS = {
    "Apache-2.0": (
        "apachelicensev20january2",
        8249,
        "4ec945fe81dfb75c7d4dced438925b1a58e0772b4f70be5c1be469e538c04115",
    ),
    "CC0-1.0": (
        "creativecommonslegalcode",
        5577,
        "4f671405bea5a33d83ed95fd7756fe40fe856f9e948afd3d44fe2f7fc41279b9",
    ),
    "GFDL-1.2-only": (
        "gnufreedocumentationlice",
        15979,
        "3c8f279bf728422b06c036e5497678e6f7e1ba92338d2d1c7652be0d0f5f1b24",
    ),
    "GFDL-1.3-only": (
        "gnufreedocumentationlice",
        17970,
        "24fe8badf79b081e94c3098679a7f131d989ec3a2fb1773791a4a4a673aba2b0",
    ),
    "GPL-2.0-only": (
        "gnugeneralpubliclicensev",
        14028,
        "2536f2a945d591519f22a14c208763ac3587218cb36accbe58480aac8c7b60b9",
    ),
    "GPL-3.0-only": (
        "gnugeneralpubliclicensev",
        27444,
        "b6f815fceb1158f075b4253b20eadbeed99e5c4c19e39c3ce062d2983e91f713",
    ),
    "LGPL-2.0-only": (
        "gnulibrarygeneralpublicl",
        19769,
        "9bca1d26d8d7f66ba933ccea2819fa0a16e6abcf8f7d19547e2cee0939917668",
    ),
    "LGPL-2.1-only": (
        "gnulessergeneralpublicli",
        20618,
        "9e00e3baab6661f136c4d922e6333590f448284454c08972d8b2360d5ae3c65c",
    ),
    "LGPL-3.0-only": (
        "gnulessergeneralpublicli",
        5662,
        "9e369942608276ed2e294e88f1b0f850fa7a34933943411396e187f4e0cf6c39",
    ),
    "MPL-1.1": (
        "mozillapubliclicensev11d",
        18381,
        "3b460f2b47fae4297b8d607d700245c4a7621cac823f83b17eb57f47bbfb0758",
    ),
    "MPL-2.0": (
        "mozillapubliclicensev20d",
        11757,
        "f22d2d4138d846864c91754c18f38023767e394b8a8a8c9c1edbf9126b13fe01",
    ),
}

# Templates for one-line license notices.
NOTICE_TEMPLATES = (
    "SPDX-License-Identifier: {}",
    "License: {}",
    *(
        f"{subject}{verb} under {article}{{}}{noun}"
        for subject in ("", "This work is ", "This project is ", "This software is ")
        for verb in ("licensed", "released", "distributed")
        for article in ("", "the ", "the terms of the ")
        for noun in ("", " License")
    ),
)


def _build_gnu_licenses(
    abbr: str, name: str, version: str, *later_texts: str
) -> tuple[tuple, tuple]:
    """Build the ``-only`` and ``-or-later`` entries for a GNU license version."""
    code = f"{abbr}-{version}"
    number = version.removesuffix(".0")
    names = (
        f"{abbr}v{number}",
        f"GNU {abbr} v{number}",
        f"GNU {name} License, version {number}",
    )
    return (
        (f"{code}-only", "copyleft", (code, *names), ()),
        (
            f"{code}-or-later",
            "copyleft",
            tuple(f"{name} or later" for name in names),
            later_texts,
        ),
    )


def _build_cc_license(code: str, terms: str, usage: str) -> tuple:
    long_name = f"Creative Commons {terms} 4.0"
    names = f"CC {code} 4.0", long_name, f"{long_name} International"
    return f"CC-{code}-4.0", usage, (*names, *(f"a {name}" for name in names)), ()


# Each entry is (SPDX identifier, usage category, aliases, license texts).
LICENSES = (
    ("MIT", "permissive", ("MIT License", "The MIT License (MIT)"), (MIT,)),
    ("ISC", "permissive", ("ISC License",), (ISC,)),
    (
        "BSD-2-Clause",
        "permissive",
        ("BSD 2-Clause License",),
        (BSD_TERMS + BSD_DISCLAIMER,),
    ),
    (
        "BSD-3-Clause",
        "permissive",
        ("BSD 3-Clause License",),
        (BSD_TERMS + BSD_THIRD_TERM + BSD_DISCLAIMER,),
    ),
    (
        "Apache-2.0",
        "permissive",
        ("Apache License 2.0", "Apache License, Version 2.0"),
        (APACHE_HEADER, APACHE_HEADER.partition("\n\n")[0]),
    ),
    ("Unlicense", "permissive", (), (UNLICENSE_HEADER,)),
    ("CC0-1.0", "permissive", ("CC0", "CC0 1.0 Universal"), ()),
    _build_cc_license("BY", "Attribution", "permissive"),
    ("MPL-1.1", "copyleft", ("Mozilla Public License 1.1",), ()),
    ("MPL-2.0", "copyleft", ("Mozilla Public License 2.0",), (MPL_HEADER,)),
    *_build_gnu_licenses("GPL", "General Public", "2.0"),
    *_build_gnu_licenses("GPL", "General Public", "3.0", GPL_HEADER),
    *_build_gnu_licenses("LGPL", "Library General Public", "2.0"),
    *_build_gnu_licenses("LGPL", "Lesser General Public", "2.1"),
    *_build_gnu_licenses("LGPL", "Lesser General Public", "3.0"),
    *_build_gnu_licenses("AGPL", "Affero General Public", "3.0"),
    *_build_gnu_licenses("GFDL", "Free Documentation", "1.2"),
    *_build_gnu_licenses("GFDL", "Free Documentation", "1.3"),
    _build_cc_license("BY-SA", "Attribution-ShareAlike", "copyleft"),
    _build_cc_license("BY-ND", "Attribution-NoDerivatives", "restricted"),
    _build_cc_license("BY-NC", "Attribution-NonCommercial", "restricted"),
    _build_cc_license("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    _build_cc_license(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    ("LicenseRef-All-Rights-Reserved", "proprietary", (), ("All rights reserved.",)),
)
