"""Texts of licences, and the wording of notices that name a licence."""

from pathlib import Path

#: Full texts by SPDX identifier, without their headings and copyright lines.
LICENCE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.""",
}
LICENCE_TEXTS["BSD-3-Clause"] = LICENCE_TEXTS["BSD-2-Clause"].replace("\n\nTHIS SOFTWARE", """

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.

THIS SOFTWARE""")
LICENCE_TEXTS |= {file.stem: file.read_text("utf-8") for file in sorted((Path(__file__).parent / "licence_files").glob("*.txt"))}

#: Headings that the texts are found under; each text is also known without one.
LICENCE_HEADINGS = {
    "MIT": ["MIT License", "The MIT License (MIT)", "The MIT License", "MIT", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License",
                     'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License",
                     'BSD 3-Clause "New" or "Revised" License'],
    "Zlib": ["zlib License", "The zlib License", "zlib/libpng License", "The zlib/libpng License"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
                   "Apache License Version 2.0, January 2004"],
    "GPL-2.0-only": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0-only": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1-only": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0-only": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"],
    "CC-BY-SA-4.0": ["Attribution-ShareAlike 4.0 International",
                     "Creative Commons Attribution-ShareAlike 4.0 International"],
}

#: Address lines of the licence's publisher that follow its copyright line, and those of older copies.
ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor,\s+Boston, MA\s+02110-1301,?\s+USA"
OLD_ADDRESS = "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"
ADDRESSED = ["GPL-2.0-only", "LGPL-2.1-only"]
#: After this line, instructions for use may follow or be left out.
TERMS_END = "END OF TERMS AND CONDITIONS"

#: Instructions for use that show a notice as an example: how they start, and how the example ends.
INSTRUCTIONS = [
    ("How to Apply These Terms to Your New", "any later version"),
    ("How to apply the Apache License to your work", "limitations under the License"),
    ("Exhibit A - Source Code Form License Notice", "mozilla.org/MPL/2.0/"),
]

#: Words before and after the names of holders, which are filled in or left general, in canonical form.
HOLDER_PHRASES = [
    ("in no event shall", "be liable"),
    ("provided by", "as is and any express"),
    ("neither name of", "nor names of"),
]

#: Names that notices use, by SPDX identifier.
LICENCE_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2", "GPL-2.0"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3", "GPL-3.0"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

for _gnu, _name, _versions in (("GPL", "GNU General Public License", ("2.0", "3.0")),
                               ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
                               ("AGPL", "GNU Affero General Public License", ("3.0",))):
    for _version in _versions:
        _short = _version.removesuffix(".0")
        LICENCE_NAMES.setdefault(f"{_gnu}-{_version}-only", [
            f"{_name}, version {_short}", f"{_gnu}v{_short}", f"{_gnu}-{_version}"])
        LICENCE_NAMES[f"{_gnu}-{_version}-or-later"] = [
            f"{_name}, version {_short} or later", f"{_name} v{_version} or later", f"{_gnu}v{_short} or later"]
LICENCE_NAMES["Zlib"] = ["zlib License"]
for _licence, _names in LICENCE_NAMES.items():
    _names.append(_licence)

#: Lines of the headers that licences ask for in source files, by SPDX identifier. A line that ends in
#: "as published by" is read together with the next one, which has the version.
HEADER_LINES = {
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License");',
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License.",
                   'The ASF licenses this file to You under the Apache License, Version 2.0',
                   'to you under the Apache License, Version 2.0 (the'],
    "MPL-2.0": ["License, v. 2.0. If a copy of the MPL was not distributed with this",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
for _gnu, _name, _versions in (("GPL", "General", ("2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
                               ("AGPL", "Affero General", ("3.0",))):
    for _version in _versions:
        _short, _by = _version.removesuffix(".0"), "as published by the Free Software Foundation"
        HEADER_LINES[f"{_gnu}-{_version}-or-later"] = [
            f"{start}under the terms of the GNU {_name} Public License {_by}, either version {_short} of the License, or{end}"
            for start in ("", "it ", "modify it ") for end in ("", " (at your option)", " (at your option) any later version.")]
        HEADER_LINES[f"{_gnu}-{_version}-only"] = [
            f"{start}under the terms of the GNU {_name} Public License{text}" for start in ("", "it ", "modify it ")
            for text in (f" version {_short} {_by}.", f" {_by}, version {_short}.", f" {_by}; version {_short}.")]

#: What a notice says before the name.
NOTICE_OPENINGS = ["Licensed under", "Released under", "Distributed under", "Available under",
                   "This work is licensed under", "This software is licensed under", "SPDX-License-Identifier:"]

#: Spellings and words that mean the same in a licence, mapped to one of them.
EQUIVALENT_WORDS = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "acknowledgement": "acknowledgment",
    "authorisation": "authorization", "authorised": "authorized", "favour": "favor", "honour": "honor",
    "fulfil": "fulfill", "noncommercial": "non commercial", "noninfringement": "non infringement",
    "copyright owner": "copyright holder", "organisation": "organization",
    "programme": "program", "whilst": "while",
}
