"""License statement templates used to train the license classifier."""

UNKNOWN = "unknown"

# Templates for statements that grant a license by name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "Available under {}.",
    "License: {}",
]

# Common license names by family. UNKNOWN holds licenses outside the listed families.
LICENSE_NAMES = {
    "mit": ["the MIT License", "the MIT licence", "MIT"],
    "apache": ["the Apache License, Version 2.0", "the Apache License", "Apache-2.0"],
    "bsd": [
        "the BSD License",
        "the 3-clause BSD license",
        "BSD-3-Clause",
        "BSD-2-Clause",
    ],
    "mpl": ["the Mozilla Public License, version 2.0", "MPL-2.0"],
    "gpl": [
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv3",
    ],
    "lgpl": [
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "agpl": ["the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"],
    "cc-by": [
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ],
    "cc-by-sa": [
        "the Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ],
    "cc-by-nc": [
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
    ],
    "cc-by-nd": [
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ],
    "public-domain": ["CC0 1.0 Universal", "CC0", "the Unlicense"],
    UNKNOWN: [
        "the Eclipse Public License, version 2.0",
        "the Artistic License",
        "the zlib License",
        "a separate license",
    ],
}

# Standard license notices and opening sentences. UNKNOWN holds hard negatives that only resemble a notice.
NOTICES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "SPDX-License-Identifier: MIT",
    ],
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ],
    UNKNOWN: [
        "She studied at MIT and has a license to teach.",
        "The Apache helicopter was released for service.",
        "The park is open to the general public, free of charge.",
        "All seats are reserved, and human rights apply to all.",
        "A gnu is a large antelope.",
        "Please cc me by 4 and attach version 2.0 of the file.",
        "BSD and Mozilla began as research software.",
        "The domain is available to the public.",
    ],
}


def standard_templates() -> list[tuple[str, str]]:
    """Return (family, text) pairs for every combination of grant template and license name, and for every notice."""
    grants = [
        (family, grant.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for grant in GRANT_TEMPLATES
    ]
    return grants + [
        (family, notice) for family, notices in NOTICES.items() for notice in notices
    ]
