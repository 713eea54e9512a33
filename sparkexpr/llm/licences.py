"""Licence notices recognised by their sentences.

Sentences are normalised (lower case, letters and digits only) and mapped to
identifiers of known licence sentences.  A sentence that places a work under a
licence, however it opens, and an SPDX line are known by the licences they
name.  The identifiers of a document, in order, are matched against rules: a
rule names a licence and the sentences that must follow one another.  All of it
is built-in expressions on one row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licences, the names that texts give them without words like "license" and "version", and their versions.
NAMES = (
    ("0BSD", "0bsd, zero clause bsd, bsd zero clause", ""),
    ("AFL-{}", "afl, academic free", "3.0"),
    ("AGPL-{}", "agpl, affero general public", "3.0"),
    ("Apache-{}", "apache, apache software", "1.1 2.0"),
    ("Artistic-{}", "artistic", "1.0 2.0"),
    ("BSD-2-Clause", "bsd 2 clause, 2 clause bsd, two clause bsd, simplified bsd", ""),
    ("BSD-3-Clause", "bsd 3 clause, 3 clause bsd, three clause bsd, new bsd, modified bsd, revised bsd", ""),
    ("BSL-{}", "bsl, boost, boost software", "1.0"),
    ("BUSL-{}", "busl, business source", "1.1"),
    ("CC0-1.0", "cc0, cc0 1 0, creative commons zero, creative commons zero 1 0, creative commons cc0, creative commons cc0 1 0", ""),
    ("CDDL-{}", "cddl, common development and distribution", "1.0 1.1"),
    ("EPL-{}", "epl, eclipse public", "1.0 2.0"),
    ("EUPL-{}", "eupl, european union public", "1.1 1.2"),
    ("GPL-{}", "gpl, general public", "2.0 3.0"),
    ("ISC", "isc", ""),
    ("LGPL-{}", "lgpl, lesser general public, library general public", "2.0 2.1 3.0"),
    ("MIT", "mit, expat, mit expat", ""),
    ("MIT-0", "mit 0, mit no attribution", ""),
    ("MPL-{}", "mpl, mozilla public", "1.1 2.0"),
    ("MS-PL", "ms pl, microsoft public", ""),
    ("NCSA", "ncsa", ""),
    ("ODbL-{}", "odbl, open database", "1.0"),
    ("OFL-{}", "ofl, sil open font, open font", "1.0 1.1"),
    ("OSL-{}", "osl, open software", "3.0"),
    ("PostgreSQL", "postgresql", ""),
    ("Unlicense", "unlicense", ""),
    ("WTFPL", "wtfpl", ""),
    ("Zlib", "zlib", ""),
)
#: Terms that Creative Commons licences combine after "BY", and their versions.
CC_TERMS = ("", "NC", "SA", "ND", "NC-SA", "NC-ND")
CC_WORDS = {"NC": "noncommercial", "SA": "sharealike", "ND": "noderivatives"}
CC_VERSIONS = "2.0 2.5 3.0 4.0"
#: What follows a version if later ones, or no others, may be chosen.
LATER = {"": "", " only": "-only", " or later": "-or-later", " or any later": "-or-later", " or at your option any later": "-or-later"}
GNU = ("AGPL-{}", "GPL-{}", "LGPL-{}")
#: Openings, in normalised text, after which a sentence names its licences.
GRANT = (
    r"(?:^(?:.*\b)?(?<!not )(?:licen[cs]ed|released|distributed|available|published|provided|modify it)(?: \w+){0,3}? under|"
    r"^(?:.* )?(?:covered|governed) by|^spdx licen[cs]e identifier) (.*)"
)
#: Words within a licence's name that do not tell licences apart.
FILLERS = (
    r"\b(?:as published by the free software foundation(?: either)?|gnu|the|an?|terms|and conditions|conditions|of|licen[cs]es?|version|v|"
    r"international|unported|universal|either|both)\b ?|\bv(?=\d)"
)

#: Known licence sentences by identifier, as their licences write them; texts are split at semicolons and colons too.
SENTENCES = (
    ("apache-compliance", "you may not use this file except in compliance with the License"),
    (
        "mit-grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    (
        "mit-condition",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ),
    (
        "isc-grant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("later-2.0", "either version 2 of the License, or (at your option) any later version"),
    ("later-2.1", "either version 2.1 of the License, or (at your option) any later version"),
    ("later-3.0", "either version 3 of the License, or (at your option) any later version"),
    (
        "bsd-redistribution",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    (
        "bsd-source",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    ),
    (
        "bsd-binary",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    (
        "bsd-endorse",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
    ),
    ("mpl-subject", "This Source Code Form is subject to the terms of the Mozilla Public License, v"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    (
        "cc0-waiver",
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or "
        "neighboring rights to this work",
    ),
)
#: Licences and the sentences that make them out: these identifiers in this order, with no other known sentence between.
RULES = (
    ("MIT", "mit-grant mit-condition"),
    ("ISC", "isc-grant"),
    ("BSD-2-Clause", "bsd-redistribution bsd-source bsd-binary"),
    ("BSD-3-Clause", "bsd-redistribution bsd-source bsd-binary bsd-endorse"),
    ("MPL-2.0", "mpl-subject"),
    ("Unlicense", "unlicense"),
    ("CC0-1.0", "cc0-waiver"),
    *(
        (f"{licence.format(version)}-or-later", f"under:{licence.format('any')} later-{version}")
        for licence, _, versions in NAMES
        if licence in GNU
        for version in versions.split()
    ),
)
#: Every known sentence holds one of these; other texts need no sentence work.
HINT = "(?i)licen[cs]|redistribut|permission|unencumbered|waived|(?:released|distributed|available|published|provided)\\s[^.]{0,40}under\\s"
#: The colon of an SPDX line ends no sentence.
SENTENCE_END = r"(?<!SPDX-License-Identifier)[.;:!?]+(?=\s|$)"


def licence_names() -> dict[str, str]:
    """Licence by name in short form, such as ``gpl 3 or later``; a name that lacks its version leads to version ``any``."""
    found = {}

    def add(licence: str, names: list[str], versions: str) -> None:
        for name in names:
            if versions:
                found[name] = licence.format("any")
            for version in versions.split() or [""]:
                for written in {version, version.removesuffix(".0")}:
                    for ending, suffix in LATER.items() if licence in GNU else [("", "")]:
                        found[f"{name} {written.replace('.', ' ')}".strip() + ending] = licence.format(version) + suffix

    for licence, names, versions in NAMES:
        add(licence, names.split(", "), versions)
    for terms in CC_TERMS:
        parts = terms.split("-") if terms else []
        long = " ".join(["creative commons attribution", *(CC_WORDS[p] for p in parts)])
        add("-".join(["CC-BY", *parts, "{}"]), [" ".join(["cc by", *parts]).lower(), long], CC_VERSIONS)
    return found


def normalised(sentence: Column) -> Column:
    return F.trim(F.lower(F.regexp_replace(sentence, "[^A-Za-z0-9]+", " ")))


def _named_licences(sentence: Column) -> Column:
    """Identifiers ``under:LICENCE`` of the licences that a normalised sentence places its work under, with blanks between."""
    names = licence_names()
    name = r"\b(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))).replace("\\ ", " ") + r")\b"
    table = F.create_map(*(F.lit(x) for short, licence in names.items() for x in (short, f"under:{licence}")))
    short = F.regexp_replace(F.regexp_extract(sentence, GRANT, 1), FILLERS, "")
    short = F.regexp_replace(short, r"(?<=gpl)v ?(?=\d)", " ")
    # Further licences count only if "and" or "or" joins them to the first.
    listed = F.regexp_extract(short, f"^{name}(?: (?:and|or) {name})*", 0)
    return F.array_join(F.transform(F.regexp_extract_all(listed, F.lit(name), F.lit(0)), lambda n: table[n]), " ")


def _identifiers(text: Column, boundary: str) -> Column:
    """Identifiers of the known sentences of ``text``, in order, as one string with one blank before and after each."""
    known: dict[str, str] = {}
    for name, sentence in SENTENCES:
        known["".join(c if c.isascii() and c.isalnum() else " " for c in sentence.lower())] = name
    table = F.create_map(*(F.lit(x) for sentence, name in known.items() for x in (" ".join(sentence.split()), name)))
    later = F.regexp_replace(text, r"(?<=\d)\+(?![\w+])", " or later")
    sentences = F.transform(F.split(later, boundary), normalised)
    found = F.transform(sentences, lambda s: F.coalesce(table[s], F.when(s.rlike(GRANT), _named_licences(s))))
    return F.concat(F.lit(" "), F.array_join(F.filter(found, lambda i: i != ""), " "), F.lit(" "))


def _found(sequence: str) -> Column:
    return F.exists("found", lambda identifiers: identifiers.contains(f" {sequence} "))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named in ``docs (doc_id, text)``.

    Returns one row per row with a licence: ``doc_id``, ``licences`` (sorted, each
    once) and ``sentences``, the identifiers found.  A rule that is part of a
    longer one that also matches does not count.  A sentence may be broken over
    lines or stand in a line of its own.  Null and empty texts have no licence;
    repeated rows are scanned each for itself.  Texts are scanned whole, however
    long.  A licence named without its version, where several exist, gives the
    identifier ``under:NAME-any`` but no licence.
    """
    text = F.col("text").cast("string")
    # Once with line breaks as blanks, once with each line on its own.
    wrapped, lines = _identifiers(text, SENTENCE_END + r"|\n\s*\n"), _identifiers(text, SENTENCE_END + r"|\n")
    scanned = docs.where(text.rlike(HINT)).select("doc_id", F.array(wrapped, lines).alias("found"))
    matches = []
    for licence, sequence in RULES:
        longer = [s for name, s in RULES if name != licence and f" {sequence} " in f" {s} "]
        holds = _found(sequence)
        for other in longer:
            holds &= ~_found(other)
        matches.append(F.when(holds, F.lit(licence)))
    sentences = F.array_distinct(F.filter(F.split(F.array_join("found", ""), " "), lambda s: s != ""))
    # A sentence that names a licence and its version is a rule of its own.
    named = F.filter("sentences", lambda s: s.startswith("under:") & ~s.endswith("-any"))
    licences = F.concat(F.array_compact(F.array(*matches)), F.transform(named, lambda s: F.substring(s, 7, 100)))
    known = scanned.withColumn("sentences", sentences).withColumn("licences", F.array_sort(F.array_distinct(licences)))
    return known.where(F.size("licences") > 0).select("doc_id", "licences", "sentences")
