"""Names of common licence families and excerpts from their standard notices."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's ``names``, which fill in notice templates, and ``passages``, which are used verbatim."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


FAMILIES = {
    "AGPL": LicenseFamily(
        ("GNU Affero General Public License", "AGPL-3.0", "AGPLv3", "GNU AGPL"),
        (
            "You should have received a copy of the GNU Affero General Public License along with this program",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions "
            "and the following disclaimer",
        ),
    ),
    "CC-BY": LicenseFamily(
        (
            "CC BY 4.0",
            "CC BY 3.0",
            "Creative Commons Attribution 4.0 International License",
            "Creative Commons Attribution License",
            "creativecommons.org/licenses/by/4.0",
        )
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 3.0",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
            "creativecommons.org/licenses/by-nc/4.0",
        )
    ),
    "CC-BY-ND": LicenseFamily(
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "Creative Commons Attribution-NoDerivs",
            "Creative Commons Attribution-NoDerivatives 4.0 International License",
            "creativecommons.org/licenses/by-nd/4.0",
        )
    ),
    "CC-BY-SA": LicenseFamily(
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "Creative Commons Attribution-ShareAlike",
            "Creative Commons Attribution-ShareAlike 4.0 International License",
            "creativecommons.org/licenses/by-sa/4.0",
        )
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPL-3.0",
            "GPL-2.0",
            "GPLv3",
            "GPLv2",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation",
            "You should have received a copy of the GNU General Public License along with this program",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "SPDX-License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Lesser General Public License, version 3",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the "
            "GNU Lesser General Public License as published by the Free Software Foundation",
        ),
    ),
    "MIT": LicenseFamily(
        (
            "MIT License",
            "MIT licensed",
            "SPDX-License-Identifier: MIT",
            "opensource.org/licenses/MIT",
        ),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License Version 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    "Proprietary": LicenseFamily(
        (),
        (
            "All rights reserved",
            "Proprietary and confidential",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced without the prior written permission of the publisher",
        ),
    ),
    "Public-Domain": LicenseFamily(
        (
            "CC0",
            "CC0 1.0 Universal",
            "Unlicense",
            "creativecommons.org/publicdomain/zero/1.0",
        ),
        (
            "This is free and unencumbered software released into the public domain",
            "released into the public domain",
            "dedicated to the public domain",
        ),
    ),
}

# Notice templates; the placeholder takes a licence name.
NOTICE_PHRASES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under a {}; additional terms may apply.",
    "Copyright the authors. All rights reserved. Use of this source code is governed by the {}.",
)

# Examples of the unknown class: licences outside the listed families, and unrelated text with similar vocabulary.
OTHER_LICENSE_NAMES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Eclipse Public License",
    "Open Government License version 3.0",
    "same license as the original",
)
HARD_NEGATIVES = (
    "You need a driving license, and the general public may apply for one.",
    "She studied at MIT and works on free software.",
    "The Apache web server was released as version 2.0 and runs on BSD and GNU systems.",
    "Mozilla published the source code of the program.",
    "All seats are reserved, and all members have equal rights.",
    "The House of Commons held a creative debate on international attribution.",
    "Permission to copy the file was granted by the library without a fee.",
    "The domain is open to the public, subject to the following terms and conditions.",
    "Send a copy by cc to the publisher before version 4.0 is released.",
)
