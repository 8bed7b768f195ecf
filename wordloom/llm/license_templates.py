"""Texts, file headers and one-line notices of common licenses, with the words that tell each apart.

``NOTICES`` lists (SPDX identifier, notice, phrase). The phrase is a part of the notice that its close
variants and other versions don't have.
"""

from __future__ import annotations

from pathlib import Path

TEXTS = Path(__file__).with_name("license_texts")

# Titles of the texts stored in files.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""

ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the organization."""

BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

NOTICES = [(name, (TEXTS / f"{name}.txt").read_text(encoding="utf-8"), title) for name, title in TITLES.items()]
NOTICES += [
    ("MIT", f"{MIT}, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. {AS_IS}", "this permission notice shall be included in all"),
    ("MIT-0", f"{MIT}. {AS_IS}", "Software is furnished to do so. The Software is provided"),
    ("ISC", f"{ISC}, provided that the above copyright notice and this permission notice appear in all copies. {ISC_AS_IS}", "this permission notice appear in all copies"),
    ("0BSD", f"{ISC}. {ISC_AS_IS}", "fee is hereby granted. The Software is provided"),
    ("BSD-2-Clause", f"{BSD} {BSD_AS_IS}", "provided with the distribution. This software is provided"),
    ("BSD-3-Clause", f"{BSD} 3. {BSD_NAMES} {BSD_AS_IS}", "to endorse or promote products derived from this software"),
    ("BSD-4-Clause", f"{BSD} 3. {BSD_ADVERTISING} 4. {BSD_NAMES} {BSD_AS_IS}", "All advertising materials mentioning features"),
    ("Apache-2.0", APACHE_HEADER, "Apache License, Version 2"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache License, Version 2"),
    ("MIT", "Released under the MIT License.", "MIT License"),
    ("MIT", "Licensed under the MIT License.", "MIT License"),
    ("MPL-2.0", MPL_HEADER, "Mozilla Public License, v. 2"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License, v. 2"),
]

# The GNU licenses differ in a word of their names and in their versions.
for _short, _kind, _versions in (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",))):
    for _version in _versions:
        _name = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        _full = f"GNU {_kind}General Public License"
        _terms = f"{_full} as published by the Free Software Foundation, either version {_version} of the License"
        NOTICES += [
            (f"{_name}-or-later", f"""This program is free software: you can redistribute it and/or modify it under the terms of the {_terms}, or (at your
                option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
                the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {_full} for more details. You should have
                received a copy of the {_full} along with this program. If not, see <https://www.gnu.org/licenses/>.""", _terms),
            (_name, f"This work is licensed under the {_full}, version {_version}.", f"{_full}, version {_version}"),
        ]

for _short, _long in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NOTICES += [
            (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}.", f"CC {_short} {_version}"),
            (f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons {_long} {_version} International License.", f"Creative Commons {_long} {_version}"),
        ]
