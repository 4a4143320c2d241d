"""Notices by which common licences are recognised, by SPDX name without ``-only`` and ``-or-later``.

For each licence: its title with the version, the header that files carry, its
short forms, and for short licences the text itself. Dates, addresses and
names of holders are left out.
"""

from __future__ import annotations

_GNU = (
    "This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License "
    "as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_ENDORSE = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
_ADVERTISE = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization. "
_AS_IS = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO"
_CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}


def _gnu(short: str, kind: str, version: str, things: tuple[str, ...] = ("program",)) -> list[str]:
    name = f"GNU {kind}General Public License"
    return [
        f"{name} version {version}", f"{name} v{version}", f"version {version} of the {name}", f"{short} version {version}", f"{short}v{version}", f"{short} {version}",
        *(_GNU.format(thing=thing, kind=kind, version=version) for thing in things),
    ]


def _creative_commons() -> dict[str, list[str]]:
    found = {}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(_CC_PARTS[part] for part in kind.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{kind}-{version}"] = [
                f"CC {kind} {version}", f"Creative Commons {name} {version}", f"{name} {version} International", f"{name} {version} Unported",
                f"creativecommons.org/licenses/{kind}/{version}",
            ]
    return found


NOTICES: dict[str, list[str]] = {
    "Apache-1.1": ["Apache License Version 1.1", "Apache Software License Version 1.1"],
    "Apache-2.0": [
        "Apache License Version 2.0", "Apache License 2.0", "Apache 2.0 License",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ],
    "ISC": ["ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": ["Zero-Clause BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED AS IS"],
    "BSD-2-Clause": ["BSD 2-Clause", "Simplified BSD License", _BSD + _AS_IS],
    "BSD-3-Clause": ["BSD 3-Clause", "New BSD License", "Modified BSD License", _BSD + _ENDORSE + _AS_IS],
    "BSD-4-Clause": ["BSD 4-Clause", _BSD + _ADVERTISE + _ENDORSE + _AS_IS],
    "GPL-1.0": _gnu("GPL", "", "1"),
    "GPL-2.0": _gnu("GPL", "", "2", ("program", "file", "software")),
    "GPL-3.0": _gnu("GPL", "", "3", ("program", "file", "software")),
    "LGPL-2.0": _gnu("LGPL", "Library ", "2", ("library",)),
    "LGPL-2.1": _gnu("LGPL", "Lesser ", "2.1", ("library", "program")),
    "LGPL-3.0": _gnu("LGPL", "Lesser ", "3", ("library", "program")),
    "AGPL-3.0": [*_gnu("AGPL", "Affero ", "3"), "Affero General Public License version 3"],
    "GFDL-1.1": ["GNU Free Documentation License Version 1.1"],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "MPL 1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-1.0": ["Eclipse Public License Version 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License Version 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License Version 1.0", "CDDL 1.0"],
    "CDDL-1.1": ["Common Development and Distribution License Version 1.1", "CDDL 1.1"],
    "EUPL-1.1": ["European Union Public Licence v. 1.1", "EUPL 1.1"],
    "EUPL-1.2": ["European Union Public Licence v. 1.2", "EUPL 1.2"],
    "BSL-1.0": ["Boost Software License Version 1.0"],
    "Artistic-1.0": ["Artistic License 1.0", "The Artistic License Preamble"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License Version 2.0"],
    "PSF-2.0": ["Python Software Foundation License Version 2"],
    "OFL-1.1": ["SIL Open Font License Version 1.1"],
    "Zlib": [
        "zlib License",
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software. "
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain.", "The Unlicense"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
    **_creative_commons(),
}
for _name, _texts in NOTICES.items():
    _texts.append(f"SPDX-License-Identifier: {_name}")
