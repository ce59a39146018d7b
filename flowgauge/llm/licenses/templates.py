"""Default templates for license scanning."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Letters and digits; a version number such as 2.0 is one word.
WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")


@dataclass(frozen=True)
class Template:
    """A tokenised license text, with the positions of the words required for a match."""

    license: str
    words: tuple[str, ...]
    required: frozenset[int]

    @classmethod
    def parse(cls, license: str, text: str) -> Template:
        """Parse a template whose ``{braces}`` mark the required words that distinguish the license."""
        words: list[str] = []
        required: set[int] = set()
        for index, section in enumerate(re.split("[{}]", text.lower())):
            section_words = WORD_PATTERN.findall(section)
            if index % 2:
                required.update(range(len(words), len(words) + len(section_words)))
            words += section_words
        if not required:
            raise ValueError(f"a wording of {license} marks no word as required")
        return cls(license, tuple(words), frozenset(required))

    @property
    def keyword_at(self) -> int:
        """The position of the longest required word, which anchors the search for this template."""
        return max(
            sorted(self.required), key=lambda position: len(self.words[position])
        )

    @property
    def keyword(self) -> str:
        """The word at ``keyword_at``."""
        return self.words[self.keyword_at]


# License names as cited in notices such as "licensed under ...", keyed by SPDX identifier.
LICENSE_NAMES = {
    "MIT": ["the {MIT License}"],
    "ISC": ["the {ISC License}"],
    "Apache-2.0": ["the {Apache} License, Version {2.0}", "the {Apache 2.0} License"],
    "BSD-2-Clause": ["the {BSD 2-Clause} License", "the {2-Clause BSD} License"],
    "BSD-3-Clause": ["the {BSD 3-Clause} License", "the {3-Clause BSD} License"],
    "GPL-2.0": ["the {GNU General} Public License, version {2}", "the {GPLv2}"],
    "GPL-3.0": ["the {GNU General} Public License, version {3}", "the {GPLv3}"],
    "LGPL-2.1": ["the GNU {Lesser} General Public License, version {2.1}"],
    "LGPL-3.0": ["the GNU {Lesser} General Public License, version {3}"],
    "AGPL-3.0": ["the GNU {Affero} General Public License, version {3}"],
    "MPL-2.0": ["the {Mozilla} Public License, version {2.0}"],
    "CC0-1.0": ["{CC0} 1.0 Universal"],
    "CC-BY-4.0": [
        "{CC BY 4.0}",
        "a {Creative Commons Attribution 4.0} International License",
    ],
    "CC-BY-SA-4.0": [
        "{CC BY-SA 4.0}",
        "a {Creative Commons Attribution-ShareAlike 4.0} International License",
    ],
    "CC-BY-ND-4.0": [
        "{CC BY-ND 4.0}",
        "a {Creative Commons Attribution-NoDerivatives 4.0} International License",
    ],
    "CC-BY-NC-4.0": [
        "{CC BY-NC 4.0}",
        "a {Creative Commons Attribution-NonCommercial 4.0} International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "{CC BY-NC-SA 4.0}",
        "a {Creative Commons Attribution-NonCommercial-ShareAlike 4.0} International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "{CC BY-NC-ND 4.0}",
        "a {Creative Commons Attribution-NonCommercial-NoDerivatives 4.0} International License",
    ],
}

_BSD_TERMS = """Redistribution and use in source and {binary} forms, with or without modification,
    are permitted provided that the following conditions are met: 1. {Redistributions} of source
    code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""

_GNU_NOTICE = """This program is free software: you can {redistribute} it and/or modify it under the
    terms of the {GNU %s} Public License as published by the Free Software Foundation, either
    version {%s} of the License, or (at your option) any later version."""

# Grant text or standard file header as published by the license steward, keyed by SPDX identifier.
LICENSE_GRANTS = {
    "MIT": """Permission is hereby granted, free of {charge}, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, {sublicense}, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without {fee} is {hereby} granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not
        use this file except in compliance with the License.""",
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": f"""{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of
        its contributors may be used to {{endorse}} or promote products derived from this software
        without specific prior written permission.""",
    "GPL-2.0": _GNU_NOTICE % ("General", "2"),
    "GPL-3.0": _GNU_NOTICE % ("General", "3"),
    "LGPL-2.1": _GNU_NOTICE % ("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE % ("Lesser General", "3"),
    "AGPL-3.0": _GNU_NOTICE % ("Affero General", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the {Mozilla} Public License, v.
        {2.0}. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and {unencumbered} software released into the {public domain}.""",
    "LicenseRef-All-Rights-Reserved": "{All rights reserved}.",
}

COMMON_LICENSES = (
    *(
        Template.parse(key, f"under {name}")
        for key, names in LICENSE_NAMES.items()
        for name in names
    ),
    *(Template.parse(key, text) for key, text in LICENSE_GRANTS.items()),
    *(
        Template.parse(key, f"{{SPDX-License-Identifier: {key}}}")
        for key in LICENSE_NAMES | LICENSE_GRANTS
    ),
)
