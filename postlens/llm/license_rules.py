"""Signatures of licences: identifiers, names and notices as regular expressions over lower-case words.

Texts are matched as words joined by single spaces, without punctuation, so a version
``2.0`` reads ``2 0``.
"""

import re

#: Label; identifiers and abbreviations, as in package metadata.
IDENTIFIERS = [
    ("0bsd", "0bsd"),
    ("afl-3", "afl 3 0"),
    ("agpl-1", "agpl( |v| v)?1( 0)?( only| or later)?"),
    ("agpl-3", "agpl( |v| v| version )?3( 0)?( only| or later)?"),
    ("agpl", "agpl"),
    ("apache-1", "(apache|asl) 1 [01]"),
    ("apache-2", "(apache|asl)( |v| v)?2( 0)?"),
    ("artistic-1", "artistic 1 0( perl| cl8)?"),
    ("artistic-2", "artistic 2 0"),
    ("beerware", "beerware"),
    ("bsd-2-clause", "(free)?bsd 2 clause( patent| views)?"),
    ("bsd-3-clause", "bsd 3 clause( clear| lbnl)?"),
    ("bsd-4-clause", "bsd 4 clause( uc)?"),
    ("bsd", "bsd"),
    ("bsl-1", "bsl 1 0"),
    ("business-source", "(busl|bsl) 1 1"),
    ("cc-by", "cc by( [1234] [05])?"),
    ("cc-by-nc", "cc by nc( [1234] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd( [1234] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa( [1234] [05])?"),
    ("cc-by-nd", "cc by nd( [1234] [05])?"),
    ("cc-by-sa", "cc by sa( [1234] [05])?"),
    ("cc0-1", "cc0( 1 0)?"),
    ("cddl-1", "cddl( 1 [01])?"),
    ("cecill-2", "cecill 2 [01]"),
    ("cpl-1", "cpl 1 0"),
    ("ecl-2", "ecl 2 0"),
    ("elastic-2", "elastic 2 0"),
    ("epl-1", "epl( |v| v)?1( 0)?"),
    ("epl-2", "epl( |v| v)?2( 0)?"),
    ("eupl-1", "eupl( 1 [012])?"),
    ("gfdl-1", "gfdl( 1 [123])?( only| or later)?"),
    ("gpl-1", "(gnu )?gpl( |v| v)?1( 0)?( only| or later)?"),
    ("gpl-2", "(gnu )?gpl( |v| v| version )?2( 0)?( only| or later)?"),
    ("gpl-3", "(gnu )?gpl( |v| v| version )?3( 0)?( only| or later)?"),
    ("gpl", "(gnu )?gpl"),
    ("ijg", "ijg"),
    ("intel", "intel"),
    ("ipl-1", "ipl 1 0"),
    ("isc", "isc"),
    ("json", "json"),
    ("lgpl-2", "(gnu )?lgpl( |v| v| version )?2( [01])?( only| or later)?"),
    ("lgpl-3", "(gnu )?lgpl( |v| v| version )?3( 0)?( only| or later)?"),
    ("lgpl", "(gnu )?lgpl"),
    ("lppl-1", "lppl 1 (0|1|2|3[ac])"),
    ("mit", "mit"),
    ("mit-0", "mit 0"),
    ("mpl-1", "mpl( |v| v)?1( [01])?"),
    ("mpl-2", "mpl( |v| v)?2( 0)?( no copyleft exception)?"),
    ("mpl", "mpl"),
    ("ms-pl", "ms pl"),
    ("ms-rl", "ms rl"),
    ("ncsa", "ncsa"),
    ("odbl-1", "odbl( 1 0)?"),
    ("odc-by-1", "odc by( 1 0)?"),
    ("ofl-1", "ofl 1 [01]"),
    ("openrail", "(creativeml |bigscience )?open ?rail( [ms])?"),
    ("openssl", "openssl"),
    ("osl-3", "osl 3 0"),
    ("pddl-1", "pddl( 1 0)?"),
    ("php-3", "php 3 01?"),
    ("postgresql", "postgresql"),
    ("psf-2", "(psf|python) 2 0"),
    ("qpl-1", "qpl 1 0"),
    ("ruby", "ruby"),
    ("sleepycat", "sleepycat"),
    ("sspl-1", "sspl( 1 0)?"),
    ("unlicense", "unlicense"),
    ("upl-1", "upl 1 0"),
    ("vim", "vim"),
    ("w3c", "w3c"),
    ("wtfpl", "wtfpl"),
    ("x11", "x11"),
    ("zlib", "zlib"),
    ("zpl-2", "zpl 2 [01]"),
]

#: Identifiers that mean other things too; they count only after the word licence.
PLAIN_WORDS = {"bsd", "ijg", "intel", "isc", "json", "mit", "mpl", "ncsa", "openssl", "postgresql", "ruby", "sleepycat", "vim", "w3c", "x11", "zlib"}

#: First words of identifiers that also name leagues, whose scores look like versions; they count likewise.
LEAGUES = {"afl", "cpl", "ecl", "epl", "ipl", "upl"}

#: Label; a licence's name in running text.
NAMES = [
    ("0bsd", "(zero clause bsd|bsd (0|zero) clause)( license)?"),
    ("afl-3", "academic free license( version| v)? ?3( 0)?"),
    ("agpl-1", "affero general public license( version| v)? ?1( 0)?"),
    ("agpl-3", "(gnu )?affero general public license( version| v)? ?3( 0)?"),
    ("agpl", "(gnu )?affero general public license"),
    ("apache-1", "apache( software)? license( version| v)? ?1( 0| 1)?"),
    ("apache-2", "apache( software)? license( version| v)? ?2( 0)?"),
    ("apache", "apache( software)? license"),
    ("artistic-1", "artistic license( version| v)? ?1( 0)?"),
    ("artistic-2", "artistic license( version| v)? ?2( 0)?"),
    ("beerware", "beer ?ware license"),
    ("bsd-2-clause", "((bsd|freebsd) (2|two) clause|(2|two) clause bsd|simplified bsd)( license)?"),
    ("bsd-3-clause", "(bsd (3|three) clause|(3|three) clause bsd|(new|modified|revised) bsd)( license)?"),
    ("bsd-4-clause", "(bsd (4|four) clause|(4|four) clause bsd|original bsd)( license)?"),
    ("bsd", "bsd( style)? licensed?"),
    ("bsl-1", "boost software license( version| v)?( ?1( 0)?)?"),
    ("business-source", "business source license( version| v)?( ?1( 1)?)?"),
    ("cc-by", "creative commons attribution( [1234] [05])?"),
    ("cc-by-nc", "creative commons attribution non ?commercial( [1234] [05])?"),
    ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(ative)?s( [1234] [05])?"),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike( [1234] [05])?"),
    ("cc-by-nd", "creative commons attribution no ?deriv(ative)?s( [1234] [05])?"),
    ("cc-by-sa", "creative commons attribution share ?alike( [1234] [05])?"),
    ("cc0-1", "creative commons zero"),
    ("cddl-1", "common development and distribution license( version| v)?( ?1( [01])?)?"),
    ("cecill-2", "cecill( free software)? license( agreement)?( version| v)?( ?2( [01])?)?"),
    ("cpl-1", "common public license( version| v)?( ?1( 0)?)?"),
    ("ecl-2", "educational community license( version| v)?( ?2( 0)?)?"),
    ("elastic-2", "elastic license( version| v)?( ?2( 0)?)?"),
    ("epl-1", "eclipse public license( version| v)? ?1( 0)?"),
    ("epl-2", "eclipse public license( version| v)? ?2( 0)?"),
    ("eupl-1", "european union public license( version| v)?( ?1( [012])?)?"),
    ("gfdl-1", "(gnu )?free documentation license( version| v)?( ?1( [123])?)?"),
    ("gpl-1", "gnu general public license( version| v)? ?1( 0)?"),
    ("gpl-2", "gnu general public license( version| v)? ?2( 0)?"),
    ("gpl-3", "gnu general public license( version| v)? ?3( 0)?"),
    ("gpl", "gnu general public license"),
    ("ijg", "independent jpeg group license"),
    ("intel", "intel open source license"),
    ("ipl-1", "ibm public license( version| v)?( ?1( 0)?)?"),
    ("isc", "isc licensed?"),
    ("json", "json license"),
    ("lgpl-2", "(gnu )?lesser general public license( version| v)? ?2( [01])?"),
    ("lgpl-3", "(gnu )?lesser general public license( version| v)? ?3( 0)?"),
    ("lgpl", "(gnu )?lesser general public license"),
    ("lgpl-2", "(gnu )?library general public license( version| v)?( ?2( 0)?)?"),
    ("lppl-1", "latex project public license( version| v)?( ?1( 3[abc]?)?)?"),
    ("mit", "(mit|expat) licensed?"),
    ("mit", "(licensed|released|distributed|available) under( the)? mit"),
    ("mit", "2 0 (or|and) mit"),
    ("mit-0", "mit no attribution( license)?"),
    ("mpl-1", "mozilla public license( version| v)? ?1( [01])?"),
    ("mpl-2", "mozilla public license( version| v)? ?2( 0)?"),
    ("mpl", "mozilla public license"),
    ("ms-pl", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal license"),
    ("ncsa", "(university of illinois )?ncsa( open source)? license"),
    ("odbl-1", "open database license( version| v)?( ?1( 0)?)?"),
    ("odc-by-1", "open data commons attribution license( version| v)?( ?1( 0)?)?"),
    ("ofl-1", "(sil )?open font license( version| v)?( ?1( [01])?)?"),
    ("openssl", "openssl license"),
    ("osl-3", "open software license( version| v)?( ?3( 0)?)?"),
    ("pddl-1", "public domain dedication and license( version| v)?( ?1( 0)?)?"),
    ("php-3", "php license( version| v)?( ?3( 01?)?)?"),
    ("postgresql", "postgresql license"),
    ("psf-2", "python software foundation license( version| v)?( ?2( 0)?)?"),
    ("qpl-1", "q public license( version| v)?( ?1( 0)?)?"),
    ("ruby", "ruby license"),
    ("sleepycat", "sleepycat license"),
    ("sspl-1", "server side public license( version| v)?( ?1( 0)?)?"),
    ("upl-1", "universal permissive license( version| v)?( ?1( 0)?)?"),
    ("vim", "vim license"),
    ("w3c", "w3c software( notice and| and document)? license"),
    ("x11", "x11 license"),
    ("zlib", "zlib( libpng)? license"),
    ("zpl-2", "zope public license( version| v)?( ?2( [01])?)?"),
]

#: Label; a sentence of the licence itself, or of the notice that it asks for.
NOTICES = [
    ("0bsd", "for any purpose with or without fee is hereby granted the software is provided as is"),
    ("agpl-3", "gnu affero general public license as published by the free software foundation either version 3"),
    ("artistic-1", "under the same terms as perl itself"),
    ("beerware", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "neither the name of the (copyright holder|copyright owner|university) nor the names of its contributors may be used to endorse"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsl-1", "free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("cc0-1", "has waived all copyright and related or neighboring rights"),
    ("gpl-2", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3"),
    ("ijg", "based in part on the work of the independent jpeg group"),
    ("isc", "for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("json", "the software shall be used for good not evil"),
    ("lgpl-2", "gnu (lesser|library) general public license as published by the free software foundation either version 2( 1)?"),
    ("lgpl-3", "gnu lesser general public license as published by the free software foundation either version 3"),
    ("mit", "free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("ncsa", "to deal with the software without restriction"),
    ("openssl", "developed by the openssl project for use in the openssl toolkit"),
    ("php-3", "subject to version 3 01? of the php license"),
    ("postgresql", "for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck you want to public license"),
    ("zlib", "provided as is without any express or implied warranty in no event will the authors be held liable"),
]

#: How sure a match is, by priority: identifiers after the word licence, notices, names, identifiers alone.
SURE = [1.0, 0.9, 0.7, 0.6]

#: Words that don't tell a licence from other texts, the most telling first.
COMMON = (
    "license licence public software source free open general common business server side database data font document clause domain "
    "new modified revised original simplified zero two three four version and the of to in under by with 0 1 2 3 4 5"
).split()

#: Phrases that always settle a label.
BASE_PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]


def spellings(pattern: str) -> list[str]:
    """Every text that a pattern of plain characters, groups, choices, ``[...]`` and ``?`` matches."""

    def choices(i: int) -> tuple[list[str], int]:
        found, run = [], [""]
        while i < len(pattern) and pattern[i] != ")":
            if pattern[i] == "|":
                found, run, i = found + run, [""], i + 1
                continue
            part = [pattern[i]]
            if pattern[i] == "(":
                part, i = choices(i + 1)
            elif pattern[i] == "[":
                part, i = list(pattern[i + 1 : pattern.index("]", i)]), pattern.index("]", i)
            i += 1
            if pattern[i : i + 1] == "?":
                part, i = ["", *part], i + 1
            run = [a + b for a in run for b in part]
        return found + run, i

    return choices(0)[0]


def keywords(pattern: str) -> list[str]:
    """Words of which every match of ``pattern`` holds at least one."""
    return sorted({min(s.split(), key=lambda w: (COMMON.index(w) if w in COMMON else -1, -len(w))) for s in spellings(pattern)})


def signatures() -> list[dict]:
    """Every rule, in order of priority; licence may be spelled with c or s."""
    alone = [(label, name) for label, name in IDENTIFIERS if name not in PLAIN_WORDS and re.match("[a-z]*", name)[0] not in LEAGUES]
    rules = []
    for priority, (before, found) in enumerate([("(spdx )?license( identifier)? ", IDENTIFIERS), ("", NOTICES), ("", NAMES), ("", alone)]):
        for label, pattern in found:
            either = lambda text: text.replace("license", "licen[cs]e")
            rules.append({
                "label": label, "keywords": keywords(either(pattern)), "pattern": either(before + pattern), "priority": priority, "sure": SURE[priority],
            })
    return rules
