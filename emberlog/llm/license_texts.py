"""Default phrases and templates for the licence scanner, as (label, text) pairs."""

# Phrases that identify a licence anywhere in a document.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_MIT = (
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the Software""",
    "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    """The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
    NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
    OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
)
_APACHE = (
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at""",
    "http://www.apache.org/licenses/LICENSE-2.0",
    """Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License.""",
)
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at"""
_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer."""
_BSD_BINARIES = """Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with
    the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
    OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
    DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
    DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
    IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
    OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC = (
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.""",
    """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
    THIS SOFTWARE.""",
)
_UNLICENSE = (
    "This is free and unencumbered software released into the public domain.",
    """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either
    in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
    any means.""",
    """In jurisdictions that recognize copyright laws, the author or authors of this software dedicate
    any and all copyright interest in the software to the public domain. We make this dedication for
    the benefit of the public at large and to the detriment of our heirs and successors. We intend this
    dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
    this software under copyright law.""",
    """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
    WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
    SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
    For more information, please refer to <https://unlicense.org/>""",
)
_GNU_ADDRESSES = (
    "see <https://www.gnu.org/licenses/>.",
    "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
)


def _build_templates(label: str, *clauses: str) -> list[tuple[str, str]]:
    """Build templates for a licence's first clause, its full text, and the suffix starting at each later clause."""
    return [
        (label, clauses[0]),
        *((label, " ".join(clauses[start:])) for start in range(len(clauses))),
    ]


def _build_gnu_templates(
    family: str, name: str, work: str, *versions: str
) -> list[tuple[str, str]]:
    """Build GNU header templates. Closing clauses have no version, so on their own they are labelled `family`."""
    openings = {
        f"{family}-{version}": f"""This {work} is free software; you can redistribute it and/or modify it under the
        terms of the {name} as published by the Free Software Foundation; either version {version} of the
        License, or (at your option) any later version."""
        for version in versions
    }
    closings = [
        f"""This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
        more details. You should have received a copy of the {name} along with this {work}; if not, {address}"""
        for address in _GNU_ADDRESSES
    ]
    full_headers = [
        (label, f"{opening} {closing}")
        for label, opening in openings.items()
        for closing in closings
    ]
    return [
        *openings.items(),
        *full_headers,
        *((family, closing) for closing in closings),
    ]


# Full texts of short public licences, standard headers of long ones, and common one-line notices.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    *_build_templates("mit", *_MIT),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    *_build_templates("apache-2", *_APACHE),
    ("gpl-2", "Licensed under the GNU General Public License, version 2."),
    ("gpl-3", "Licensed under the GNU General Public License, version 3."),
    *_build_gnu_templates("gpl", "GNU General Public License", "program", "2", "3"),
    *_build_gnu_templates(
        "lgpl", "GNU Lesser General Public License", "library", "2.1"
    ),
    *_build_gnu_templates("agpl", "GNU Affero General Public License", "program", "3"),
    ("mpl-2", _MPL),
    ("mpl-2", f"{_MPL} https://mozilla.org/MPL/2.0/."),
    *dict.fromkeys(
        _build_templates("bsd", _BSD_OPENING, _BSD_BINARIES, _BSD_DISCLAIMER)
        + _build_templates(
            "bsd", _BSD_OPENING, _BSD_BINARIES, _BSD_ENDORSEMENT, _BSD_DISCLAIMER
        )
    ),
    *_build_templates("isc", *_ISC),
    *_build_templates("unlicense", *_UNLICENSE),
    (
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    (
        "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    (
        "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    ("all-rights-reserved", "All rights reserved."),
)
