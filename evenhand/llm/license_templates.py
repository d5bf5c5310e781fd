"""Templates for licence detection: licence names, key passages and common notice phrasings."""

from __future__ import annotations

UNKNOWN = "unknown"

PHRASINGS = (
    "Licensed under {}.",
    "Released under {}.",
    "Available under {}.",
    "Distributed under {}.",
    "Published under {}.",
    "Licensed under the terms of {}.",
    "This work is licensed under {}.",
    "This file is subject to {}.",
    "Use of this source code is governed by {}.",
    "You can redistribute it and/or modify it under the terms of {}.",
    "License: {}",
)

# Creative Commons condition names, as (version 4 spelling, earlier spelling).
CONDITIONS = {
    "BY": ("Attribution", "Attribution"),
    "NC": ("NonCommercial", "NonCommercial"),
    "ND": ("NoDerivatives", "NoDerivs"),
    "SA": ("ShareAlike", "ShareAlike"),
}


def _creative_commons(*variants: str) -> tuple[str, ...]:
    """Build each variant's names for every version, so that version-specific wording doesn't predict a family."""
    names = []
    for variant in variants:
        v4_name, legacy_name = map(
            "-".join, zip(*(CONDITIONS[code] for code in variant.split("-")))
        )
        titles = (
            v4_name,
            f"{v4_name} 4.0 International",
            f"{legacy_name} 3.0 Unported",
            f"{legacy_name} 2.0 Generic",
        )
        names += [
            f"CC-{variant}-4.0",
            f"CC {variant} 3.0",
            *map("a Creative Commons {} License".format, titles),
        ]
    return tuple(names)


# Each family's SPDX identifier, followed by its common names.
LICENSE_NAMES = {
    "MIT": ("MIT", "the MIT License", "the Expat License"),
    "Apache": (
        "Apache-2.0",
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache Software License",
    ),
    "BSD": (
        "BSD-3-Clause",
        "the BSD License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "ISC": ("ISC", "the ISC License"),
    "MPL": (
        "MPL-2.0",
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
    ),
    "GPL": (
        "GPL-3.0-or-later",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
    ),
    "LGPL": (
        "LGPL-2.1-or-later",
        "the GNU LGPL",
        "the GNU Lesser General Public License",
    ),
    "AGPL": ("AGPL-3.0-only", "the GNU AGPL", "the GNU Affero General Public License"),
    "CC-BY": _creative_commons("BY"),
    "CC-BY-SA": _creative_commons("BY-SA"),
    "CC-BY-ND": _creative_commons("BY-ND"),
    "CC-BY-NC": _creative_commons("BY-NC", "BY-NC-SA", "BY-NC-ND"),
    "public-domain": (
        "CC0-1.0",
        "CC0",
        "the Unlicense",
        "the Creative Commons Zero public domain dedication",
    ),
    UNKNOWN: (
        "EPL-2.0",
        "the Eclipse Public License, version 2.0",
        "the European Union Public License",
        "the Artistic License 2.0",
        "the Boost Software License, Version 1.0",
        "the Open Government License v. 3.0",
        "a separate agreement",
    ),
}

# Additional SPDX identifiers for some families.
IDENTIFIERS = {
    "BSD": ("BSD-2-Clause",),
    "GPL": ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only"),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-only", "LGPL-3.0-or-later"),
    "AGPL": ("AGPL-3.0-or-later",),
    "CC-BY-NC": ("CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
}
# Families whose name is also used as an adjective, as in "MIT licensed".
ADJECTIVES = ("MIT", "Apache", "BSD", "ISC", "MPL", "GPL", "LGPL", "AGPL")

# Bigrams that indicate a stricter variant of a family. A text containing one is not confirmed as that family.
_NONCOMMERCIAL = ("by nc", "attribution noncommercial", "attribution non")
_NO_DERIVATIVES = (
    "by nd",
    "attribution noderivatives",
    "attribution noderivs",
    "attribution no",
)
RESTRICTIONS = {
    "CC-BY": (
        *_NONCOMMERCIAL,
        *_NO_DERIVATIVES,
        "by sa",
        "attribution sharealike",
        "attribution share",
    ),
    "CC-BY-SA": _NONCOMMERCIAL,
    "CC-BY-ND": _NONCOMMERCIAL,
}

# Sentences from licence texts and headers. Those in the unknown class are hard negatives with similar wording.
PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {name} Public License as published by the Free Software Foundation, either version 3 of the "
            "License, or any later version.",
        )
        for family, name in (
            ("GPL", "General"),
            ("LGPL", "Lesser General"),
            ("AGPL", "Affero General"),
        )
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    UNKNOWN: (
        "You need a license to drive, and the general public may apply for one.",
        "The study was published by MIT and released under embargo.",
        "The Apache server was released with a new version of the software.",
        "All seats are reserved, and passengers have rights.",
        "The domain is public, but the work is in progress.",
        "The creative work of the commons is free of charge.",
    ),
}


def templates() -> dict[str, list[str]]:
    """Return the notice templates for each family, including the unknown class."""
    notices = {
        family: [
            *(
                f"SPDX-License-Identifier: {name}"
                for name in (names[0], *IDENTIFIERS.get(family, ()))
            ),
            *(
                [f"{family} licensed.", f"This code is {family} licensed."]
                if family in ADJECTIVES
                else []
            ),
            *(phrasing.format(name) for name in names for phrasing in PHRASINGS),
        ]
        for family, names in LICENSE_NAMES.items()
    }
    return {
        family: [*notices.get(family, ()), *PASSAGES.get(family, ())]
        for family in LICENSE_NAMES | PASSAGES
    }
