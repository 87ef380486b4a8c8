"""Standard notices and typical one-line statements for common public licenses, keyed by SPDX identifier."""

from __future__ import annotations

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Each notice uses the wording prescribed by its license.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
any purpose, commercial or non-commercial, and by any means."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# (SPDX identifier, name used in one-line statements, notice text)
_SOFTWARE_LICENSES = [
    ("MIT", "MIT License", _MIT),
    ("Apache-2.0", "Apache License, Version 2.0", _APACHE),
    ("BSD-2-Clause", "BSD 2-Clause License", _BSD),
    ("BSD-3-Clause", "BSD 3-Clause License", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    ("ISC", "ISC License", _ISC),
    ("MPL-2.0", "Mozilla Public License 2.0", _MOZILLA),
    ("Unlicense", "Unlicense", _UNLICENSE),
    *[
        (spdx_id, f"{name}, version {version}", _GNU.format(name=name, version=version))
        for spdx_id, name, version in [
            ("GPL-2.0", "GNU General Public License", "2"),
            ("GPL-3.0", "GNU General Public License", "3"),
            ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
            ("LGPL-3.0", "GNU Lesser General Public License", "3"),
            ("AGPL-3.0", "GNU Affero General Public License", "3"),
        ]
    ],
]

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]


def builtin_templates() -> list[tuple[str, str]]:
    """Return the built-in (SPDX identifier, template text) pairs."""
    templates = [(RIGHTS_RESERVED, "All rights reserved"), ("CC0-1.0", "CC0 1.0")]
    for spdx_id, name, notice in _SOFTWARE_LICENSES:
        texts = (notice, f"under the {name}", f"SPDX-License-Identifier: {spdx_id}")
        templates += [(spdx_id, text) for text in texts]
    for terms in _CREATIVE_COMMONS_LICENSES:
        full_name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
        templates += [
            (f"CC-{terms}-4.0", text)
            for text in (f"CC {terms} 4.0", f"Creative Commons {full_name} 4.0")
        ]
    return templates
