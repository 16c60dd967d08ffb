"""License notice templates used for license detection."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice text and its license, named by SPDX identifier where one exists."""

    license: str
    text: str


# License names as they appear in one-line notices.
LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MIT": ["the MIT License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
}
NOTICE_PREFIXES = ("Licensed under", "Released under", "Distributed under")

# The Creative Commons licenses are combinations of these terms.
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Grant clauses from the standard license headers.
GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License"
)
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)
GRANTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "BSD-2-Clause": BSD_GRANT,
    "BSD-3-Clause": (
        f"{BSD_GRANT}: nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": GNU_GRANT.format("General", "2"),
    "GPL-3.0": GNU_GRANT.format("General", "3"),
    "LGPL-2.1": GNU_GRANT.format("Lesser General", "2.1"),
    "LGPL-3.0": GNU_GRANT.format("Lesser General", "3"),
    "AGPL-3.0": GNU_GRANT.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "All-Rights-Reserved": "All rights reserved.",
}


def generate_standard_templates() -> Iterator[LicenseTemplate]:
    """Yield header, one-line notice and SPDX tag templates for common software and content licenses."""
    names = dict(LICENSE_NAMES)
    for code in CREATIVE_COMMONS_LICENSES:
        full_name = "-".join(CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        names[f"CC-{code}-4.0"] = [
            f"CC {code} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        ]
    yield from map(LicenseTemplate._make, GRANTS.items())
    for license_id, aliases in names.items():
        yield LicenseTemplate(license_id, f"SPDX-License-Identifier: {license_id}")
        yield from (
            LicenseTemplate(license_id, f"{prefix} {name}")
            for prefix in NOTICE_PREFIXES
            for name in aliases
        )
