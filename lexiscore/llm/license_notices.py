"""Notices, headings and short texts of common licenses."""

from __future__ import annotations

# Standard notices by SPDX identifier (a suffix tells several notices of one license apart).
# A notice that names no version has an identifier without one.
LICENSE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
}

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement"
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

LICENSE_NOTICES |= {
    "0BSD text": f"{_ISC}. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
    "AFL-3.0": "Licensed under the Academic Free License version 3.0",
    "Apache-2.0 heading": "Apache License Version 2.0, January 2004",
    "Apache-2.0 file": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "Apache-1.1 heading": "The Apache Software License, Version 1.1",
    "Artistic-2.0 heading": "The Artistic License 2.0",
    "BSD-2-Clause text": f"{_BSD_START} {_BSD_END}",
    "BSD-3-Clause text": f"{_BSD_START} 3. {_BSD_NAMES} {_BSD_END}",
    "BSD-4-Clause text": f"{_BSD_START} 3. {_BSD_ADVERTISING}",
    "BSL-1.0 heading": "Boost Software License - Version 1.0 - August 17th, 2003",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "CC0-1.0 heading": "CC0 1.0 Universal",
    "CDDL-1.0 heading": "COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.0",
    "CDDL-1.0": "The contents of this file are subject to the terms of the Common Development and Distribution License",
    "EPL-1.0": "made available under the terms of the Eclipse Public License v1.0",
    "EPL-1.0 heading": "Eclipse Public License - v 1.0",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "EPL-2.0 heading": "Eclipse Public License - v 2.0",
    "EUPL-1.2": "Licensed under the EUPL, Version 1.2",
    "EUPL-1.2 heading": "European Union Public Licence v. 1.2",
    "ISC": f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MPL-2.0 heading": "Mozilla Public License Version 2.0",
    "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1",
    "PostgreSQL": "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "WTFPL": "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",
}

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_DATES = {"GPL-2.0": "June 1991", "GPL-3.0": "29 June 2007", "LGPL-2.1": "February 1999", "LGPL-3.0": "29 June 2007", "AGPL-3.0": "19 November 2007"}
_PROGRAM = "is free software: you can redistribute it and/or modify it under the terms of"
_PUBLISHED = "as published by the Free Software Foundation"
LICENSE_NOTICES |= {f"{_family} program": f"This program {_PROGRAM} the GNU {_kind} Public License {_PUBLISHED}" for _family, _kind in _GNU.items()}
for _name, _date in _GNU_DATES.items():
    _family, _version = _name.split("-")
    _title, _number = f"GNU {_GNU[_family]} Public License", _version.removesuffix(".0")
    _program = f"{_PROGRAM} the {_title} {_PUBLISHED}"
    LICENSE_NOTICES |= {
        f"{_name} heading": f"{_title} Version {_number}, {_date}",
        f"{_name} work": f"This work is licensed under the {_title}, version {_number}",
        f"{_name} short": f"licensed under the {_title}, version {_number}",
        f"{_name} only": f"This program {_program}, version {_number}",
        f"{_name} or later": f"This program {_program}, either version {_number} of the License, or (at your option) any later version",
        f"{_name} program": f"This program {_PROGRAM} version {_number} of the {_title} {_PUBLISHED}",
        f"{_name} terms": f"under the terms of version {_number} of the {_title}",
    }

_CC_TERMS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
for _code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        _terms = "-".join(_CC_TERMS[term] for term in _code.split("-"))
        LICENSE_NOTICES |= {
            f"CC-{_code}-{_version} work": f"This work is licensed under a Creative Commons {_terms} {_version} {_scope} License",
            f"CC-{_code}-{_version} terms": f"licensed under a Creative Commons {_terms} {_version} {_scope} License",
            f"CC-{_code}-{_version} short": f"licensed under CC {_code} {_version}",
        }

# Names that follow "licensed under the" and the like.
_SHORT_NAMES = {
    "AGPL-3.0": ("AGPLv3", "AGPL-3.0"),
    "Apache-2.0": ("Apache License 2.0", "Apache 2.0 license", "Apache-2.0 license"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD license"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD license"),
    "GPL-2.0": ("GPLv2", "GPL-2.0", "GPL version 2"),
    "GPL-3.0": ("GPLv3", "GPL-3.0", "GPL version 3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("LGPLv2.1", "LGPL-2.1"),
    "LGPL-3.0": ("LGPLv3", "LGPL-3.0"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "MPL 2.0"),
}
for _verb in ("licensed", "released", "distributed", "available"):
    LICENSE_NOTICES |= {f"{_name} {_verb} {_short}": f"{_verb} under the {_short}" for _name, _shorts in _SHORT_NAMES.items() for _short in _shorts}
