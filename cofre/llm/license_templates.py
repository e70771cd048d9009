"""Text templates for common licenses and license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license's SPDX identifier and the reference text used to detect it."""

    license: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", 2),
    "GPL-3.0": ("General Public License", 3),
    "LGPL-3.0": ("Lesser General Public License", 3),
    "AGPL-3.0": ("Affero General Public License", 3),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

COMMON_TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("MPL-2.0", _MPL),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        LicenseTemplate(identifier, template.format(name=name, version=version))
        for identifier, (name, version) in _GNU_LICENSES.items()
        for template in (_GNU, "GNU {name}, version {version}")
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", notice)
        for code, name in _CREATIVE_COMMONS.items()
        for notice in (f"CC {code} 4.0", f"Creative Commons {name} 4.0")
    ),
)
