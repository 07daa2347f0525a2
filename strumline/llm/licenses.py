"""Find software and content licences in texts with ordered signature rules.

A text is reduced to its lower-cased words. Each licence family of ``FAMILIES`` gives one regular
expression for each form in ``FORMS`` in which licences are declared; a rule runs only on texts
that hold its keyword. ``SENTENCES`` adds what licence texts and file headers say themselves, for
copies that do not name their licence. A hit that lies inside another rule's hit is suppressed, and of hits over
the same words the rule with the higher priority stays, so "gnu lesser general public license
version 2 1" is not also reported as an unversioned one. Everything runs as built-in
functions in the scan, without a shuffle.

Four plain phrases (``PHRASES``) are counted at all their places, suppressed or not.

Defined results: null and empty texts have no words and no labels; repeated rows are judged each;
an empty table gives an empty result. Added columns replace others of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strumline.llm.common import PLAIN_WORD, let

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrase and its label, counted at every place.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licences by SPDX identifier without the version: a word that every text naming them holds, the name in
#: words, and the published versions. A name gives the version that follows it, or none.
FAMILIES = [
    ("AFL", "academic", r"academic free licen[sc]e", "1.1 1.2 2.0 2.1 3.0"),
    ("AGPL", "affero", r"(?:gnu )?affero general public licen[sc]e", "1.0 3.0"),
    ("Apache", "apache", r"apache (?:software )?licen[sc]e", "1.0 1.1 2.0"),
    ("APSL", "apple", r"apple public source licen[sc]e", "1.0 1.1 1.2 2.0"),
    ("Artistic", "artistic", r"artistic licen[sc]e", "1.0 2.0"),
    ("BSL", "boost", r"boost software licen[sc]e", "1.0"),
    ("BSD-2-Clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[sc]e)", ""),
    ("BSD-2-Clause", "freebsd", r"freebsd licen[sc]e", ""),
    ("BSD-3-Clause", "bsd", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd|revised bsd)(?: style)?(?: licen[sc]e)", ""),
    ("BSD-4-Clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[sc]e)", ""),
    ("BSD", "bsd", r"bsd(?: style)? licen[sc]e", ""),
    ("0BSD", "bsd", r"(?:zero clause bsd|0 bsd|bsd zero clause)(?: licen[sc]e)", ""),
    ("0BSD", "0bsd", r"0bsd licen[sc]e", ""),
    ("BUSL", "business", r"business source licen[sc]e", "1.0 1.1"),
    ("CC0", "cc0", r"(?:creative commons )?cc0", "1.0"),
    ("CC-BY", "by", r"cc by(?: licen[sc]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY", "creative", r"creative commons (?:licen[sc]e )?(?:by|attribution)(?: licen[sc]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY", "creativecommons", r"creativecommons org licenses by", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-SA", "sa", r"cc by sa", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-SA", "creative", r"creative commons attribution share ?alike(?: licen[sc]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-SA", "creativecommons", r"creativecommons org licenses by sa", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC", "nc", r"cc by nc", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC", "creative", r"creative commons attribution non ?commercial(?: licen[sc]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC", "creativecommons", r"creativecommons org licenses by nc", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-ND", "nd", r"cc by nd", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-ND", "creative", r"creative commons attribution no ?deriv(?:s|atives)(?: licen[sc]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC-SA", "nc", r"cc by nc sa", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC-SA", "creative", r"creative commons attribution non ?commercial share ?alike(?: licen[sc]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC-ND", "nc", r"cc by nc nd", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC-ND", "creative", r"creative commons attribution non ?commercial no ?deriv(?:s|atives)(?: licen[sc]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CDDL", "development", r"common development and distribution licen[sc]e", "1.0 1.1"),
    ("CECILL", "cecill", r"cecill(?: free software)? licen[sc]e(?: agreement)?", "1.0 1.1 2.0 2.1"),
    ("CPL", "common", r"common public licen[sc]e", "1.0"),
    ("ECL", "educational", r"educational community licen[sc]e", "1.0 2.0"),
    ("Elastic", "elastic", r"elastic licen[sc]e", "2.0"),
    ("EPL", "eclipse", r"eclipse public licen[sc]e", "1.0 2.0"),
    ("EUPL", "european", r"european union public licen[sc]e", "1.0 1.1 1.2"),
    ("GFDL", "documentation", r"(?:gnu )?free documentation licen[sc]e", "1.1 1.2 1.3"),
    ("GPL", "general", r"(?:gnu )?general public licen[sc]e", "1.0 2.0 3.0"),
    ("GPL", "gpl", r"(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("HPND", "historical", r"historical permission notice and disclaimer licen[sc]e", ""),
    ("IPL", "ibm", r"ibm public licen[sc]e", "1.0"),
    ("ISC", "isc", r"isc licen[sc]e", ""),
    ("LGPL", "lesser", r"(?:gnu )?lesser general public licen[sc]e", "2.1 3.0 2.0"),
    ("LGPL", "library", r"(?:gnu )?library general public licen[sc]e", "2.0"),
    ("LGPL", "lgpl", r"(?:gnu )?lgpl", "2.1 3.0 2.0"),
    ("AGPL", "agpl", r"(?:gnu )?agpl", "1.0 3.0"),
    ("LPPL", "latex", r"latex project public licen[sc]e", "1.0 1.1 1.2 1.3c"),
    ("MIT", "mit", r"mit(?: x11)? licen[sc]e", ""),
    ("MIT", "expat", r"expat(?: x11)? licen[sc]e", ""),
    ("MIT-0", "attribution", r"mit no attribution licen[sc]e", ""),
    ("MPL", "mozilla", r"mozilla public licen[sc]e", "1.0 1.1 2.0"),
    ("MS-PL", "microsoft", r"microsoft public licen[sc]e", ""),
    ("MS-RL", "microsoft", r"microsoft reciprocal licen[sc]e", ""),
    ("NCSA", "illinois", r"university of illinois(?: ncsa)?(?: open source)? licen[sc]e", ""),
    ("ODbL", "database", r"open database licen[sc]e", "1.0"),
    ("ODC-By", "commons", r"open data commons attribution licen[sc]e", "1.0"),
    ("OFL", "font", r"(?:sil )?open font licen[sc]e", "1.0 1.1"),
    ("OpenSSL", "openssl", r"openssl licen[sc]e", ""),
    ("OSL", "open", r"open software licen[sc]e", "1.0 1.1 2.0 2.1 3.0"),
    ("PHP", "php", r"php licen[sc]e", "3.0 3.01"),
    ("PostgreSQL", "postgresql", r"postgresql licen[sc]e", ""),
    ("PSF", "python", r"python(?: software foundation)? licen[sc]e", "2.0"),
    ("QPL", "q", r"q public licen[sc]e", "1.0"),
    ("Ruby", "ruby", r"ruby(?: s)? licen[sc]e", ""),
    ("SSPL", "server", r"server side public licen[sc]e", "1.0"),
    ("Unlicense", "unlicense", r"(?:the )?unlicense", ""),
    ("UPL", "universal", r"universal permissive licen[sc]e", "1.0"),
    ("Vim", "vim", r"vim licen[sc]e", ""),
    ("W3C", "w3c", r"w3c software(?: notice and)? licen[sc]e", ""),
    ("WTFPL", "want", r"do what the fuck you want to public licen[sc]e", ""),
    ("Zlib", "zlib", r"zlib(?: libpng)? licen[sc]e", ""),
    ("ZPL", "zope", r"zope public licen[sc]e", "1.1 2.0 2.1"),
    ("Public-Domain", "domain", r"(?:released into|in|dedicated to) the public domain", ""),
]

#: Names that are written as one word with their version, as in "GPLv3".
JOINED = {"GPL": "2.0 3.0", "LGPL": "2.1 3.0 2.0", "AGPL": "3.0"}

_GRANT = r"(?:licen[sc]ed|released|distributed|available|provided|published)(?: to you)? under(?: the)?(?: terms (?:of|and conditions of))?(?: the)? "

#: Form: confidence and how it is built from the family's name and its identifier in words.
#: Forms come in order of priority.
FORMS = {
    "tag": (1.0, lambda name, words: rf"spdx licen[sc]e identifier {words}(?: only| or later)?"),
    "grant": (0.95, lambda name, words: _GRANT + name),
    "link": (0.9, lambda name, words: rf"(?:opensource|spdx|choosealicense) (?:org|com) licen[sc]es? {words}"),
    "name": (0.6, lambda name, words: name),
}

#: Characteristic sentences of licence texts and of the headers that files carry, in words.
#: ``BSD`` and ``CC`` stand for sentences that several licences of the family share.
SENTENCES = [
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("MIT", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("MIT-0", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided as is"),
    ("NCSA", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction"),
    ("BSL-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("OFL-1.1", "permission is hereby granted free of charge to any person obtaining a copy of the font software to use study copy merge embed modify redistribute and sell modified and unmodified copies of the font software"),
    ("BSD", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("BSD", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("BSD", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("BSD-2-Clause", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution this software is provided by"),
    ("BSD-3-Clause", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-4-Clause", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("ISC", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("HPND", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("PostgreSQL", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("Zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("Zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("Unlicense", "this is free and unencumbered software released into the public domain"),
    ("Unlicense", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary"),
    ("WTFPL", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed"),
    ("Apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("Apache-2.0", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of"),
    ("GPL-2.0", "gnu general public license as published by the free software foundation either version 2 of the license"),
    ("GPL-2.0", "gnu general public license as published by the free software foundation version 2"),
    ("GPL-3.0", "gnu general public license as published by the free software foundation either version 3 of the license"),
    ("GPL-3.0", "gnu general public license as published by the free software foundation version 3"),
    ("GPL-3.0", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("GPL", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("GPL-3.0", "the licenses for most software and other practical works are designed to take away your freedom to share and change the works"),
    ("LGPL-2.0", "gnu library general public license as published by the free software foundation either version 2 of the license"),
    ("LGPL-2.1", "gnu lesser general public license as published by the free software foundation either version 2 1 of the license"),
    ("LGPL-3.0", "gnu lesser general public license as published by the free software foundation either version 3 of the license"),
    ("LGPL-3.0", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("AGPL-3.0", "gnu affero general public license as published by the free software foundation either version 3 of the license"),
    ("AGPL-3.0", "the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation with the community in the case of network server software"),
    ("GFDL-1.3", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 3"),
    ("MPL-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("MPL-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("EPL-1.0", "this program and the accompanying materials are made available under the terms of the eclipse public license v1 0"),
    ("EPL-2.0", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    ("CDDL-1.0", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("CC0-1.0", "the person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
    ("CC", "the work as defined below is provided under the terms of this creative commons public license"),
    ("CC-BY-4.0", "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons attribution 4 0 international public license"),
    ("CC-BY-SA-4.0", "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons attribution sharealike 4 0 international public license"),
]

#: Every rule needs one of these sequences in the words; most texts have none.
GATES = [
    "licen", " cc", " creative commons ", " public domain ", "gpl",
    " permission ", " permitted ", " redistribut", " copyright", " warrant", " free software ", " advertising materials ", " misrepresented ", " anyone is free to ",
]


def _spaced(identifier: str) -> str:
    return "".join(c if c.isalnum() else " " for c in identifier.lower())


def _number(version: str) -> str:
    """A version as it is written in words: "2 1", and "2" or "2 0"."""
    first, rest = version.split(".")
    return rf"{first}(?: 0)?" if rest == "0" else f"{first} {rest}"


def _named() -> list[tuple[str, str, str]]:
    """Label, keyword and pattern of every licence name, with each version and without one."""
    out = []
    for label, keyword, name, versions in FAMILIES:
        out += [(f"{label}-{v}", keyword, rf"{name} (?:v(?:ersion)? ?)?{_number(v)}") for v in versions.split()]
        out.append((label, keyword, name))
    for label, versions in JOINED.items():
        word = label.lower()
        out += [(f"{label}-{v}", f"{word}v{v[0]}", f"{word}v{_number(v)}") for v in versions.split()]
    return out


def rules() -> list[tuple[str, str, str, int, float]]:
    """Label, keyword, pattern, priority (0 first) and confidence of every rule."""
    out, names = [], _named()
    labels = list(dict.fromkeys(label for label, _, _ in names))
    for form, (score, build) in FORMS.items():
        # Tags and links hold the identifier only, so one rule for each is enough.
        entries = [(label, _spaced(label).split()[0], "") for label in labels] if form in ("tag", "link") else names
        for label, keyword, name in entries:
            out.append((label, "spdx" if form == "tag" else keyword, build(name, _spaced(label)), len(out), score))
    # A sentence is its own keyword, so its pattern runs only where it matches.
    return out + [(label, sentence, sentence, len(out) + i, 0.9) for i, (label, sentence) in enumerate(SENTENCES)]


def _rule_table(entries: list[tuple[str, str, str, int, float]]) -> Column:
    names = ("label", "keyword", "pattern", "priority", "score")
    marked = lambda e: (e[0], f" {e[1]} ", f"(?<= )(?:{e[2]})(?= )", *e[3:])
    return F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, marked(e)))) for e in entries))


def _hits(words: Column, table: Column) -> Column:
    """Every place where a rule matches ``words`` (spaced text with a space at both ends)."""

    def places(rule: Column) -> Column:
        # Marks survive the split into words, whose numbers are then the match's bounds.
        marked = F.regexp_replace(words, rule["pattern"], F.lit("\x01$0\x02"))
        at = lambda test: lambda ws: F.array_compact(F.transform(ws, lambda w, i: F.when(test(w), i - 1)))
        split = F.split(marked, " ")
        starts = let(split, at(lambda w: w.startswith("\x01")))
        ends = let(split, at(lambda w: w.endswith("\x02")))
        return F.zip_with(starts, ends, lambda a, b: F.struct(
            a.alias("start"), (-b).alias("minus_end"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["score"].alias("score")
        ))

    return F.flatten(F.transform(F.filter(table, lambda r: F.contains(words, r["keyword"])), places))


def _unsuppressed(hits: Column) -> Column:
    """Hits that lie in no other hit; of equal ones the first by priority."""
    inside = lambda h, o: (o["start"] <= h["start"]) & (o["minus_end"] <= h["minus_end"])
    equal = lambda h, o: (o["start"] == h["start"]) & (o["minus_end"] == h["minus_end"])
    beaten = lambda h, o: inside(h, o) & (~equal(h, o) | (o["priority"] < h["priority"]))
    return let(hits, lambda hs: F.filter(hs, lambda h: ~F.exists(hs, lambda o: beaten(h, o))))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``licenses`` (the unsuppressed hits), ``n_base``, ``first_word``,
    ``last_word``, ``base_labels``, ``labels`` and ``score`` (the surest hit's confidence)."""
    body = F.coalesce(F.col(text), F.lit(""))
    gated = lambda words: F.exists(F.array(*(F.lit(g) for g in GATES)), lambda g: F.contains(words, g))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.translate(body, upper, upper.lower()), _BETWEEN_WORDS, " "), F.lit(" "))
    phrases = _rule_table([(label, phrase.split()[0], phrase, 0, 0.5) for phrase, label in PHRASES.items()])
    kind = "array<struct<start:int,minus_end:int,priority:int,label:string,score:double>>"
    when_gated = lambda table: F.when(F.col("_words").isNotNull(), _hits(F.col("_words"), table)).otherwise(F.array().cast(kind))
    starts = F.transform("_base", lambda h: h["start"])
    labels = lambda hits: F.array_distinct(F.transform(hits, lambda h: h["label"]))
    joined = lambda values: F.array_join(F.array_sort(values), ",")
    return (
        docs.withColumn("n_words", F.regexp_count(body, F.lit(PLAIN_WORD)).cast("long"))
        .withColumn("_words", let(F.regexp_replace(spaced, " +", " "), lambda words: F.when(gated(words), words)))
        .withColumn("_base", when_gated(phrases))
        .withColumn("_found", when_gated(_rule_table(rules())))
        .withColumn("licenses", _unsuppressed(F.col("_found")))
        .withColumns(
            {
                "n_base": F.size("_base").cast("long"),
                "first_word": F.array_min(starts).cast("long"),
                "last_word": F.array_max(starts).cast("long"),
                "base_labels": joined(labels("_base")),
                "labels": joined(F.array_distinct(F.concat(labels("_base"), labels("licenses")))),
                "score": F.coalesce(F.array_max(F.transform(F.concat("_base", "licenses"), lambda h: h["score"])), F.lit(0.0)),
            }
        )
        .drop("_words", "_base", "_found")
    )
