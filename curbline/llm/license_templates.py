"""Notice templates for common licenses."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ["public-domain", "permissive", "copyleft", "restricted", "proprietary"]


class Template(NamedTuple):
    """A notice text that identifies a ``license``.

    A ``family`` groups licenses whose notices are so similar that one nearly contains the others.
    """

    license: str
    category: str
    text: str
    family: str | None = None


# Maps (SPDX identifier, category, family) to the license's standard notices and opening text.
NOTICES = {
    ("MIT", "permissive", None): [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ],
    ("Apache-2.0", "permissive", None): [
        "Apache License, Version 2.0",
        "under the Apache 2.0 License",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    ("BSD-2-Clause", "permissive", None): [
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    ("BSD-3-Clause", "permissive", None): [
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ],
    ("ISC", "permissive", None): [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    ("MPL-2.0", "copyleft", None): [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    ("GFDL-1.3", "copyleft", None): ["GNU Free Documentation License, Version 1.3"],
    ("CC0-1.0", "public-domain", None): [
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero/1.0",
    ],
    ("Unlicense", "public-domain", None): [
        "This is free and unencumbered software released into the public domain"
    ],
    ("LicenseRef-All-Rights-Reserved", "proprietary", None): [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ],
}

# GNU licenses with their versions, and Creative Commons licenses with their categories.
GNU_LICENSES = {
    "GPL": ("General", ["2", "3"]),
    "LGPL": ("Lesser General", ["2.1", "3"]),
    "AGPL": ("Affero General", ["3"]),
}
COMMONS_LICENSES = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}


def common_templates() -> list[Template]:
    """Return notice and SPDX tag templates for about thirty common licenses."""
    notices = dict(NOTICES)
    for short_name, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            notices[f"{short_name}-{float(version)}", "copyleft", "GNU"] = [
                f"GNU {name} Public License, version {version}",
                f"under the terms of the GNU {name} Public License as published by the Free "
                f"Software Foundation, either version {version} of the License",
            ]
    for short_name, (name, category) in COMMONS_LICENSES.items():
        for version in ("3.0", "4.0"):
            notices[f"CC-{short_name}-{version}", category, "CC"] = [
                f"CC {short_name} {version}",
                f"Creative Commons {name} {version}",
                f"creativecommons.org/licenses/{short_name}/{version}",
            ]
    return [
        Template(spdx_id, category, text, family)
        for (spdx_id, category, family), texts in notices.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ]
