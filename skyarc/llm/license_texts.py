"""Templates for detecting common licences: their standard notices, plus the full text of short licences.

Licences are keyed by SPDX identifier. Matching ignores case and punctuation.
"""

_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free "
    "Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU_LICENSES = {
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any "
    "direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, "
    "procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however "
    "caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software, and to permit persons to whom the Software is furnished to do so"
)
_MIT_CONDITION = (
    "subject to the following conditions: The above copyright notice and this permission notice shall be included in "
    "all copies or substantial portions of the Software."
)
_MIT_DISCLAIMER = (
    'The Software is provided "as is", without warranty of any kind, express or implied, including but not limited '
    "to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall "
    "the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of "
    "contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other "
    "dealings in the Software."
)

_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted"
)
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = (
    'The software is provided "as is" and the author disclaims all warranties with regard to this software including '
    "all implied warranties of merchantability and fitness. In no event shall the author be liable for any special, "
    "direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or "
    "profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection "
    "with the use or performance of this software."
)

TEMPLATES = {
    "0BSD": [f"{_ISC_GRANT}. {_ISC_DISCLAIMER}"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", _BSD_GRANT, f"{_BSD_GRANT} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [
        "BSD 3-Clause",
        f"{_BSD_GRANT} {_BSD_ENDORSEMENT}",
        f"{_BSD_GRANT} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "ISC": [
        "under the ISC License",
        f"{_ISC_GRANT}, {_ISC_CONDITION}",
        f"{_ISC_GRANT}, {_ISC_CONDITION} {_ISC_DISCLAIMER}",
    ],
    "MIT": [
        "under the MIT License",
        _MIT_GRANT,
        f"{_MIT_GRANT}, {_MIT_CONDITION} {_MIT_DISCLAIMER}",
    ],
    "MIT-0": ["MIT No Attribution", f"{_MIT_GRANT}. {_MIT_DISCLAIMER}"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "Zlib": ["under the zlib License"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    **{
        f"{name}-{version}": [
            f"{title} License, {prefix} {version}" for prefix in ("version", "v.", "")
        ]
        for name, title, versions in [
            ("EPL", "Eclipse Public", ["1.0", "2.0"]),
            ("GFDL", "GNU Free Documentation", ["1.2", "1.3"]),
            ("MPL", "Mozilla Public", ["1.1", "2.0"]),
        ]
        for version in versions
    },
    **{
        name: [
            f"GNU {family} Public License, version {version}",
            _GNU_GRANT.format(family, version),
        ]
        for name, (family, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-{version}": [
            f"CC {terms} {version}",
            f"Creative Commons {title} {version}",
        ]
        for terms, title in _CREATIVE_COMMONS.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
    },
}
