"""Notices and texts of common licences, by their short names."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer."""

_BSD2 = _BSD + """ Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD3 = _BSD2 + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

TEMPLATES = [
    ("MIT", _MIT),
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD2),
    ("BSD-3-Clause", _BSD3),
    ("MPL-2.0", _MPL),
    ("Unlicense", _UNLICENSE),
    ("Unlicense", "Released under the Unlicense."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("ISC", _ISC),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("proprietary", "All rights reserved."),
]

for _short, _name, _versions in [
        ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
        ("LGPL", "GNU Library General Public License", ("2.0",)),
        ("AGPL", "GNU Affero General Public License", ("3.0",)),
        ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
        ("Apache", "Apache License", ("1.1", "2.0"))]:
    for _version in _versions:
        _number = _version.removesuffix(".0")
        TEMPLATES += [(f"{_short}-{_version}", f"{_name}, version {_number}"), (f"{_short}-{_version}", f"{_name} {_number}"),
                      (f"{_short}-{_version}", f"{_name} v{_number}")]
        if _name.startswith("GNU"):
            TEMPLATES.append((f"{_short}-{_version}", _GNU.format(_name, _number)))

for _short, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-ND", "Attribution-NoDerivs"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs")]:
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _kind = "International" if _version == "4.0" else "Unported" if _version == "3.0" else "Generic"
        TEMPLATES += [(f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}."),
                      (f"CC-{_short}-{_version}", f"CC {_short} {_version}"),
                      (f"CC-{_short}-{_version}", f"{_name} {_version} {_kind}"),
                      (f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons {_name} {_version} {_kind} License.")]
