"""Licence texts and notices to look for: names and their public standard wordings.

The texts of long licences are files in the folder ``licenses``.
"""

from importlib.resources import files
from itertools import product

CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-NC-SA": [f"Attribution-{nc}-{sa}" for nc, sa in product(["NonCommercial", "Non-Commercial"], ["ShareAlike", "Share Alike"])],
    "BY-NC-ND": [
        f"Attribution-{nc}-{nd}"
        for nc, nd in product(["NonCommercial", "Non-Commercial"], ["NoDerivatives", "NoDerivs", "No Derivative Works"])
    ],
}
GNU = {
    "GPL": ("GNU General Public License", ["1", "2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2", "2.1", "3"]),
    "Library GPL": ("GNU Library General Public License", ["2"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
IDENTIFIERS = (
    "0BSD AFL-3.0 AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause "
    "BSL-1.0 CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later "
    "ISC LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later MIT MIT-0 MPL-1.1 MPL-2.0 OFL-1.1 "
    "PostgreSQL Unlicense WTFPL Zlib"
).split()


def notices() -> dict[str, tuple[str, str]]:
    """Short notices, each with the words that tell it apart from the notices of other licences."""
    found = {
        "Apache-2.0 notice": ("Licensed under the Apache License, Version 2.0.", "Apache 2.0"),
        "MIT notice": ("Released under the MIT License.", "MIT"),
        "ISC notice": ("Released under the ISC License.", "ISC"),
        "BSD notice": ("Released under the BSD License.", "BSD"),
        "BSD-2-Clause notice": ("Released under the BSD 2-Clause License.", "BSD 2"),
        "BSD-3-Clause notice": ("Released under the BSD 3-Clause License.", "BSD 3"),
        "Unlicense notice": ("Released under the Unlicense.", "Unlicense"),
        "MPL-2.0 notice": ("Licensed under the Mozilla Public License, version 2.0.", "Mozilla 2.0"),
        "MPL-2.0 header": (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
            "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
            "Mozilla 2.0",
        ),
        "EPL-2.0 notice": ("Licensed under the Eclipse Public License, version 2.0.", "Eclipse 2.0"),
        "BSL-1.0 notice": ("Distributed under the Boost Software License, Version 1.0.", "Boost 1.0"),
        "OFL-1.1 notice": ("This Font Software is licensed under the SIL Open Font License, Version 1.1.", "SIL 1.1"),
        "CC0-1.0 notice": ("Licensed under CC0 1.0.", "CC0 1.0"),
    }
    for name, (title, versions) in GNU.items():
        found[f"{name} notice"] = (f"This work is licensed under the {title}.", title)
        for version in versions:
            full = version if "." in version else f"{version}.0"
            found[f"{name}-{full} notice"] = (f"This work is licensed under the {title}, version {version}.", f"{title} {version}")
            found[f"{name}-{full} title"] = (f"licensed under the {title}, version {version}", f"{title} {version}")
            found[f"{name}-{full} short notice"] = (f"Licensed under the {name}v{version}.", f"{name}v{version}")
            found[f"{name}-{full} header"] = (
                "This program is free software; you can redistribute it and/or modify it under the terms of the "
                f"{title} as published by the Free Software Foundation; either version {version} of the License, or (at your "
                "option) any later version.",
                f"{title} {version}",
            )
    for (kind, titles), version in product(CREATIVE_COMMONS.items(), ["1.0", "2.0", "2.5", "3.0", "4.0"]):
        found[f"CC-{kind}-{version} notice"] = (f"Licensed under CC {kind} {version}.", f"CC {kind} {version}")
        found[f"CC-{kind}-{version} address"] = (
            f"creativecommons.org/licenses/{kind}/{version}",
            f"creativecommons {kind} {version}",
        )
        for i, title in enumerate(titles):
            found[f"CC-{kind}-{version} title{f' {i + 1}' if i else ''}"] = (
                f"licensed under a Creative Commons {title} {version} License",
                f"Creative Commons {title} {version}",
            )
    for name in IDENTIFIERS:
        text = f"SPDX-License-Identifier: {name}"
        found[f"{name} identifier"] = (text, text)
    return found


def long_texts() -> dict[str, str]:
    folder = files("changeflow.llm") / "licenses"
    return {path.name.removesuffix(".txt"): path.read_text(encoding="utf-8") for path in folder.iterdir() if path.name.endswith(".txt")}


# Of each notice, the words that must be found in it.
TELLING = {name: telling for name, (_, telling) in notices().items()} | {"Apache-2.0 header": "Apache 2.0"}
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
BSD_ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This "
    "product includes software developed by the organization. 4. Neither the name of the copyright holder nor the names of its "
    "contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, '
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
LICENSES = {
    **{name: text for name, (text, _) in notices().items()},
    **long_texts(),
    "All rights reserved": "All rights reserved.",
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER,
    "BSD-4-Clause": BSD_CONDITIONS + BSD_ADVERTISING + BSD_DISCLAIMER,
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
        "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this software "
        "dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the "
        "public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of "
        "relinquishment in perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "
        '"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE "
        "USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
        "damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this "
        "software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a "
        "product, an acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source versions must "
        "be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may not be removed or "
        "altered from any source distribution."
    ),
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
        "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
        'IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER "
        "IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE."
    ),
}
