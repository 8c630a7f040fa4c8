"""Templates for license scanning. Braces mark the key phrases required for a match."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    label: str
    text: str
    is_name: bool = False


# Name-only templates for four license families.
NAME_TEMPLATES = (
    LicenseTemplate("gpl", "{GNU General Public License}", is_name=True),
    LicenseTemplate("apache", "{Apache License}", is_name=True),
    LicenseTemplate("cc-by", "{CC BY}", is_name=True),
    LicenseTemplate("mit", "{MIT License}", is_name=True),
)

_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the {%s} as published by the Free"
    " Software Foundation, either {version %s} of the License, or (at your option) any later"
    " version"
)
_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_SPDX_IDS = (
    "apache-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    "isc",
    "mit",
    "mpl-2.0",
    *_GNU_LICENSES,
)

# Standard notices and grant clauses, as published by the license stewards.
NOTICE_TEMPLATES = (
    *(
        LicenseTemplate(label, _GNU_NOTICE % parts)
        for label, parts in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(label, "{%s}, {version %s}" % parts)
        for label, parts in _GNU_LICENSES.items()
    ),
    *(LicenseTemplate(label, "{%s}" % label) for label in _CREATIVE_COMMONS),
    *(
        LicenseTemplate(label, "{Creative Commons %s}" % name)
        for label, name in _CREATIVE_COMMONS.items()
    ),
    *(
        LicenseTemplate(label, "{SPDX-License-Identifier: %s}" % label)
        for label in _SPDX_IDS
    ),
    LicenseTemplate("cc-by", "licensed under a {Creative Commons Attribution} License"),
    LicenseTemplate("cc0-1.0", "{CC0 1.0} Universal"),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    LicenseTemplate("apache-2.0", "www.{apache.org/licenses/LICENSE-2.0}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " {without restriction}, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are"
        " permitted} provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to {endorse or promote products} derived"
        " from this software without specific {prior written permission}",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with"
        " or without fee is hereby granted}",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
