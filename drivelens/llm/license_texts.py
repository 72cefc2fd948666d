"""Texts of known licences and the usual notices, with their SPDX names.

Longer licences lie in the folder ``license_files``, each under its name.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <https://unlicense.org/>"""


def _bsd() -> list[tuple[str, str]]:
    """The BSD licences with and without title and clause numbers, by the usual names for the holder."""
    found = []
    titles = ("", "{} License", "The {} License", '{} "{}" License')
    names = (("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("REGENTS", "REGENTS"), ("AUTHOR", "AUTHOR"))
    for title, numbered, (holders, holder) in product(titles, (True, False), names):
        disclaimer = BSD_DISCLAIMER.replace("COPYRIGHT HOLDERS", holders).replace("COPYRIGHT HOLDER", holder)
        for name, called, nickname, endorsements in (
                ("BSD-2-Clause", "BSD 2-Clause", "Simplified", [""]),
                ("BSD-3-Clause", "BSD 3-Clause", "New or Revised", [BSD_ENDORSEMENT, BSD_ENDORSEMENT.replace("copyright holder", "University")])):
            for endorsement in endorsements:
                text = "\n\n".join([title.format(called, nickname), BSD_CONDITIONS, endorsement, disclaimer])
                for number in () if numbered else ("1. ", "2. ", "3. "):
                    text = text.replace(f"\n{number}", "\n* ")
                found.append((text, name))
    return found


def _long() -> list[tuple[str, str]]:
    """The licences of ``license_files``, whole and without what follows their terms."""
    found = []
    for file in sorted(files(__package__).joinpath("license_files").iterdir(), key=lambda f: f.name):
        text, name, end = file.read_text("utf-8"), file.name.removesuffix(".txt"), "END OF TERMS AND CONDITIONS"
        terms = text.partition(end)[0]
        found += [(form, name) for form in dict.fromkeys([text, terms + end if end in text else text, terms])]
    return found


#: (text, name). A licence that is often copied without its title is listed in both forms.
LICENSES = [
    (MIT, "MIT"),
    (MIT.split("\n\n", 1)[1], "MIT"),
    ("The " + MIT, "MIT"),
    (MIT.replace("MIT License", "The MIT License (MIT)", 1), "MIT"),
    (ISC, "ISC"),
    (ISC.split("\n\n", 1)[1], "ISC"),
    ("The " + ISC, "ISC"),
    *_bsd(),
    (UNLICENSE, "Unlicense"),
    *_long(),
]

#: The names that notices use, and the SPDX name.
TITLES = [
    ("the MIT License", "MIT"),
    ("the ISC License", "ISC"),
    ("the Apache License, Version 2.0", "Apache-2.0"),
    ("the GNU General Public License, version 2", "GPL-2.0"),
    ("the GNU General Public License, version 3", "GPL-3.0"),
    ("the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    ("the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    ("the GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("the Mozilla Public License, version 2.0", "MPL-2.0"),
    ("CC BY 4.0", "CC-BY-4.0"),
    ("CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("CC BY-NC 4.0", "CC-BY-NC-4.0"),
]

#: (licence, its versions, name) of the family whose files carry the same header.
GNU = [
    ("GNU General Public License", ("1", "2", "3"), "GPL"),
    ("GNU Lesser General Public License", ("2", "2.1", "3"), "LGPL"),
    ("GNU Affero General Public License", ("3",), "AGPL"),
]


def _headers() -> list[tuple[str, str]]:
    """The sentences at the head of source files that name their licence."""
    apache = 'the Apache License, Version 2.0 (the "License")'
    found = [(f"{start} {apache}{rest}", "Apache-2.0") for start in ("Licensed under", "Licensed to you under", "The ASF licenses this file to you under")
             for rest in ("", "; you may not use this file except in compliance with the License")]
    found += [(f"This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0{rest}", "MPL-2.0") for rest in ("", ".")]
    for (title, versions, short), subject in product(GNU, ("This program", "This library", "This file", "This software")):
        may = f"{subject} is free software; you can redistribute it and/or modify it under the terms of the {title}"
        by = "as published by the Free Software Foundation"
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            found += [(f"{may} {terms}", name) for terms in (
                f"{by}; either version {version} of the License, or (at your option) any later version",
                f"{by}; version {version} of the License", f"{by}; version {version}", f"version {version} {by}", f", version {version}, {by}")]
    return found


#: (notice, name) of every title in the usual sentences, of the headers of source files and of SPDX tags.
NOTICES = [(f"{sentence} {title}", name) for title, name in TITLES for sentence in (
    "Licensed under", "Released under", "Distributed under", "This work is licensed under", "This software is licensed under",
    "This program is released under", "License:")]
NOTICES += _headers()
NOTICES += [(f"SPDX-License-Identifier: {name}{suffix}", name) for name in sorted({name for _, name in LICENSES + NOTICES})
            for suffix in ("", *(("-only", "-or-later") if "GPL" in name or "GFDL" in name else ()))]
