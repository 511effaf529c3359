"""Licence notice templates grouped by family, plus hard negatives that resemble them."""

import re
from typing import NamedTuple

UNKNOWN = "unknown"

_LEGAL_WORDS = (
    r"licen[cs]|copyright|rights|permission|redistribut|public\W+domain|creative\W*commons|gpl"
    r"|mpl\b|cc(?:0|\W+by)\b"
)


class LicenceFamily(NamedTuple):
    """A licence family's confirmation regex and notice templates.

    ``mark`` must match within a paragraph's space-joined words to confirm the family.
    """

    mark: str
    templates: tuple[str, ...]


def _to_raw_text_pattern(pattern: str) -> str:
    """Adapt a regex for space-joined words to match raw text with its punctuation intact."""
    # \b treats underscores as word characters, so use lookarounds instead. The lookbehind is
    # faster when placed after the literal.
    with_lookbehind = re.sub(r"\\b(\w+)", r"\1(?<![a-z0-9]\1)", pattern)
    return with_lookbehind.replace(r"\b", "(?![a-z0-9])").replace(
        " ", r"(?:[^\p{L}\p{N}]++)"
    )


def _grant_templates(*names: str) -> tuple[str, ...]:
    """Build common one-line grant statements for each licence name."""
    templates = (
        "Licensed under {}.",
        "Released under {}.",
        "Distributed under the terms of {}.",
    )
    return tuple(template.format(name) for name in names for template in templates)


def _mention_templates(*names: str) -> tuple[str, ...]:
    """Build sentences that mention each licence without granting it."""
    templates = (
        "There was a long debate on whether {} is too strict.",
        "What does {} mean for my company?",
        "The lawyer wrote a book about the history of {}.",
        "Critics say that {} is hard to understand.",
    )
    return tuple(template.format(name) for name in names for template in templates)


def _identifier_templates(*names: str) -> tuple[str, ...]:
    templates = ("SPDX-License-Identifier: {}", "License: {}")
    return tuple(template.format(name) for name in names for template in templates)


def _gnu_templates(variant: str, abbrev: str) -> tuple[str, ...]:
    name = f"GNU {variant} Public License"
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        f" the {name} as published by the Free Software Foundation, either version 3 of the"
        " License, or (at your option) any later version."
    )
    copy_notice = (
        f"You should have received a copy of the {name} along with this program."
    )
    aliases = (
        template.format(abbrev)
        for template in ("the {}", "the {}v2", "the {}v3", "the GNU {}")
    )
    return (
        header,
        copy_notice,
        *_grant_templates(f"the {name}", *aliases),
        *_identifier_templates(abbrev),
    )


def _creative_commons_templates(terms: str, abbrev: str) -> tuple[str, ...]:
    suffixes = ("License", "4.0 International License")
    names = (f"a Creative Commons {terms} {suffix}" for suffix in suffixes)
    url = f"creativecommons.org/licenses/{abbrev}/4.0"
    return (
        url,
        *_grant_templates(*names, f"CC {abbrev} 4.0"),
        *_identifier_templates(f"CC-{abbrev}-4.0"),
    )


# The standard notices and opening clauses of public licences.
FAMILIES = {
    "MIT": LicenceFamily(
        r"\bmit licen|licen\w+ (identifier )?mit\b|permission is hereby granted free of charge",
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            ' software and associated documentation files (the "Software"), to deal in the Software'
            " without restriction, including without limitation the rights to use, copy, modify,"
            " merge, publish, distribute, sublicense, and/or sell copies of the Software.",
            "The MIT License (MIT)",
            *_grant_templates("the MIT License"),
            *_identifier_templates("MIT"),
        ),
    ),
    "Apache": LicenceFamily(
        r"\bapache\b",
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
            " file except in compliance with the License.",
            "You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
            *_grant_templates(
                "the Apache License, Version 2.0", "the Apache 2.0 license"
            ),
            *_identifier_templates("Apache-2.0"),
        ),
    ),
    "BSD": LicenceFamily(
        r"\bbsd\b|redistribution and use in source and binary forms",
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met:",
            "Use of this source code is governed by a BSD-style license.",
            *_grant_templates(
                "the BSD License",
                "the BSD 3-Clause License",
                "the BSD 2-Clause License",
            ),
            *_identifier_templates("BSD-3-Clause", "BSD-2-Clause"),
        ),
    ),
    "ISC": LicenceFamily(
        r"\bisc\b|for any purpose with or without fee",
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted, provided that the above copyright notice and this"
            " permission notice appear in all copies.",
            *_grant_templates("the ISC License"),
            *_identifier_templates("ISC"),
        ),
    ),
    "MPL": LicenceFamily(
        r"\bmpl\b|mozilla public",
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            *_grant_templates("the Mozilla Public License 2.0", "the MPL"),
            *_identifier_templates("MPL-2.0"),
        ),
    ),
    "GPL": LicenceFamily(r"\bgpl|gnu general public", _gnu_templates("General", "GPL")),
    "LGPL": LicenceFamily(
        r"\blgpl|lesser general public", _gnu_templates("Lesser General", "LGPL")
    ),
    "AGPL": LicenceFamily(
        r"\bagpl|affero general public", _gnu_templates("Affero General", "AGPL")
    ),
    "CC-BY": LicenceFamily(
        r"(cc|licenses) by\b|commons attribution",
        _creative_commons_templates("Attribution", "BY"),
    ),
    "CC-BY-SA": LicenceFamily(
        r"\bby sa\b|share ?alike",
        _creative_commons_templates("Attribution-ShareAlike", "BY-SA"),
    ),
    "CC-BY-ND": LicenceFamily(
        r"\bby nd\b|no ?deriv",
        _creative_commons_templates("Attribution-NoDerivatives", "BY-ND"),
    ),
    "CC-BY-NC": LicenceFamily(
        r"\bby nc\b|non ?commercial",
        (
            *_creative_commons_templates("Attribution-NonCommercial", "BY-NC"),
            *_creative_commons_templates(
                "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
            ),
            *_creative_commons_templates(
                "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"
            ),
        ),
    ),
    "public-domain": LicenceFamily(
        r"public domain|\bcc0\b|\bunlicense\b",
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
            *_grant_templates("CC0 1.0", "the Unlicense"),
            *_identifier_templates("CC0-1.0", "Unlicense"),
        ),
    ),
    "proprietary": LicenceFamily(
        r"rights reserved|written permission|proprietary",
        (
            "All rights reserved.",
            "Copyright (c) the authors. All rights reserved.",
            "No part of this publication may be reproduced or transmitted in any form or by any"
            " means without the prior written permission of the publisher.",
            *_identifier_templates("proprietary"),
        ),
    ),
}

# Prefilter: a lowercased paragraph with no match is not a licence notice. Includes every family's
# confirmation regex, so no paragraph that could be confirmed is filtered out.
LEGAL_TERMS_PATTERN = "|".join(
    [_LEGAL_WORDS, *(_to_raw_text_pattern(f.mark) for f in FAMILIES.values())]
)

# Synthetic paragraphs that use legal terms but grant none of the licences above.
HARD_NEGATIVES = (
    "She passed the test and got her driving licence in the spring.",
    "The restaurant is fully licensed and opens at six.",
    "Only a licensed electrician may carry out this work.",
    "The bank is licensed under the laws of the state.",
    "His license was suspended under the terms of the agreement.",
    "Enter your license key to activate version 2.0 of the software.",
    "A site license covers all copies within one school.",
    "The public license fee will rise again next year.",
    "Researchers at MIT say that the patent was licensed to a start-up.",
    "The Apache server needs permission to read this file.",
    "Creative Commons was founded to make sharing easier.",
    "The rumour has been in the public domain for weeks.",
    "The court heard that all rights of the accused were respected.",
    "Human rights groups welcomed the news that he was released under the amnesty.",
    "The studio bought the film rights to the novel.",
    "Some seats are reserved for those with voting rights.",
    "Permission to build was granted by the council, free of charge.",
    "You may not enter without the permission of the owner.",
    "Permission denied: you do not have the rights to modify this source code.",
    "The tax aims at the redistribution of income in any form.",
    "Copyright law differs from one country to another.",
    "They were sued for copyright infringement by the publisher.",
    "See the accompanying file for the license of this work.",
    "Photograph used with permission.",
    "The mail was sent with a cc by mistake.",
    *_grant_templates(
        "the Example Public License, version 2.0",
        "the Sample Community License",
        "a commercial agreement",
        "the same license as the original",
        "the Open Widget License 4.0",
        "the General Terms of Use",
    ),
    *_mention_templates(
        "the MIT License",
        "the Apache License",
        "the BSD License",
        "the GPL",
        "the GNU General Public License",
        "a Creative Commons license",
        "the public domain",
    ),
    *_identifier_templates("Example-1.0", "other", "none"),
)
