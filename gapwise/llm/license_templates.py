"""Text and notice templates for common licenses, paired with their SPDX identifiers."""

PROPRIETARY = "LicenseRef-all-rights-reserved"

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express '
    "or implied warranties, including, but not limited to, the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
    "copyright holder or contributors be liable for any direct, indirect, incidental, special, "
    "exemplary, or consequential damages (including, but not limited to, procurement of substitute "
    "goods or services; loss of use, data, or profits; or business interruption) however caused "
    "and on any theory of liability, whether in contract, strict liability, or tort (including "
    "negligence or otherwise) arising in any way out of the use of this software, even if advised "
    "of the possibility of such damage."
)
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version."
)

# GNU licenses as (short name, full name, version).
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", "2.0"),
    ("GPL", "GNU General Public License", "3.0"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3.0"),
    ("AGPL", "GNU Affero General Public License", "3.0"),
)

# Creative Commons licenses as (abbreviated terms, full terms).
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# License names as they appear in one-line notices.
_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (f"{short}-{version}", f"the {name}, version {version}")
        for short, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{short}-4.0", f"CC {short} 4.0")
        for short, _ in _CREATIVE_COMMONS_LICENSES
    ),
    *(
        (f"CC-{short}-4.0", f"a Creative Commons {terms} 4.0 International License")
        for short, terms in _CREATIVE_COMMONS_LICENSES
    ),
)

# License text for short licenses, and standard headers for long ones.
_LICENSE_TEXTS = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. The Software is provided "as is", without warranty '
        "of any kind, express or implied, including but not limited to the warranties of "
        "merchantability, fitness for a particular purpose and noninfringement. In no event shall "
        "the authors or copyright holders be liable for any claim, damages or other liability, "
        "whether in an action of contract, tort or otherwise, arising from, out of or in "
        "connection with the Software or the use or other dealings in the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    *(
        (f"{short}-{version}", _GNU_HEADER.format(name=name, version=version))
        for short, name, version in _GNU_LICENSES
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (PROPRIETARY, "All rights reserved."),
)

TEMPLATES = (
    *_LICENSE_TEXTS,
    *(
        (license_id, f"{prefix} {name}.")
        for license_id, name in _LICENSE_NAMES
        for prefix in (
            "Licensed under",
            "Released under",
            "This work is licensed under",
        )
    ),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in dict(_LICENSE_NAMES)
    ),
)
