"""Signatures of software and content licences, as patterns over lower-case words.

Each licence has a label, a pattern of its name and one of its short form. Four kinds of
phrase are searched for each, the most telling first; see :func:`signatures`. A name without
a version gives the family's label. Licence texts and file headers that name no licence are
known by their characteristic sentences.
"""

from __future__ import annotations

import re

# label, full name, short form. Words are separated by one space.
LICENSES = [
    ("agpl-1.0", r"affero general public license(?: version)? 1(?: 0)?", r"agpl ?v?1(?: 0)?"),
    ("agpl-3.0", r"gnu affero general public license(?: version)? 3(?: 0)?", r"agpl ?v?3(?: 0)?"),
    ("apache-1.0", r"apache(?: software)? license(?: version)? 1 0", r"apache 1 0"),
    ("apache-1.1", r"apache(?: software)? license(?: version)? 1 1", r"apache 1 1"),
    ("apache-2.0", r"apache license(?: version)? 2(?: 0)?", r"apache 2(?: 0)?"),
    ("artistic-1.0", r"artistic license(?: version)? 1(?: 0)?", r"artistic 1 0"),
    ("artistic-2.0", r"artistic license(?: version)? 2(?: 0)?", r"artistic 2 0"),
    ("beerware", r"beerware license", r"beerware"),
    ("boost-1.0", r"boost software license(?: version)? 1(?: 0)?", r"bsl 1 0"),
    ("bsd-0-clause", r"zero clause bsd license", r"0bsd"),
    ("bsd-2-clause", r"(?:simplified|2 clause|two clause) bsd license", r"bsd 2 clause"),
    ("bsd-3-clause", r"(?:new|modified|revised|3 clause|three clause) bsd license", r"bsd 3 clause"),
    ("bsd-4-clause", r"(?:original|4 clause|four clause) bsd license", r"bsd 4 clause"),
    ("busl-1.1", r"business source license(?: version)? 1 1", r"busl 1 1"),
    ("cc-by-2.0", r"creative commons attribution 2 0", r"cc by 2 0"),
    ("cc-by-3.0", r"creative commons attribution 3 0", r"cc by 3 0"),
    ("cc-by-4.0", r"creative commons attribution 4 0", r"cc by 4 0"),
    ("cc-by-nc-3.0", r"creative commons attribution non ?commercial 3 0", r"cc by nc 3 0"),
    ("cc-by-nc-4.0", r"creative commons attribution non ?commercial 4 0", r"cc by nc 4 0"),
    ("cc-by-nc-nd-3.0", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s 3 0", r"cc by nc nd 3 0"),
    ("cc-by-nc-nd-4.0", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0", r"cc by nc nd 4 0"),
    ("cc-by-nc-sa-3.0", r"creative commons attribution non ?commercial share ?alike 3 0", r"cc by nc sa 3 0"),
    ("cc-by-nc-sa-4.0", r"creative commons attribution non ?commercial share ?alike 4 0", r"cc by nc sa 4 0"),
    ("cc-by-nd-4.0", r"creative commons attribution no ?deriv(?:ative)?s 4 0", r"cc by nd 4 0"),
    ("cc-by-sa-3.0", r"creative commons attribution share ?alike 3 0", r"cc by sa 3 0"),
    ("cc-by-sa-4.0", r"creative commons attribution share ?alike 4 0", r"cc by sa 4 0"),
    ("cc0-1.0", r"creative commons (?:zero|cc0)(?: v?1 0)?(?: universal)?", r"cc0(?: 1 0)?"),
    ("cddl-1.0", r"common development and distribution license(?: version)? 1(?: 0)?", r"cddl 1 0"),
    ("cecill-2.1", r"cecill free software license agreement v?2 1", r"cecill 2 1"),
    ("cpl-1.0", r"common public license(?: version)? 1(?: 0)?", r"cpl 1 0"),
    ("ecl-2.0", r"educational community license(?: version)? 2(?: 0)?", r"ecl 2 0"),
    ("elastic-2.0", r"elastic license(?: version)? 2(?: 0)?", r"elastic 2 0"),
    ("epl-1.0", r"eclipse public license(?: version)? 1(?: 0)?", r"epl 1 0"),
    ("epl-2.0", r"eclipse public license(?: version)? 2(?: 0)?", r"epl 2 0"),
    ("eupl-1.1", r"european union public licen[cs]e(?: version)? 1 1", r"eupl 1 1"),
    ("eupl-1.2", r"european union public licen[cs]e(?: version)? 1 2", r"eupl 1 2"),
    ("gfdl-1.2", r"gnu free documentation license(?: version)? 1 2", r"gfdl 1 2"),
    ("gfdl-1.3", r"gnu free documentation license(?: version)? 1 3", r"gfdl 1 3"),
    ("gpl-1.0", r"gnu general public license(?: version)? 1(?: 0)?", r"gpl ?v?1(?: 0)?"),
    ("gpl-2.0", r"gnu general public license(?: version)? 2(?: 0)?", r"gpl ?v?2(?: 0)?"),
    ("gpl-3.0", r"gnu general public license(?: version)? 3(?: 0)?", r"gpl ?v?3(?: 0)?"),
    ("isc", r"isc license", r"isc"),
    ("lgpl-2.0", r"gnu library general public license(?: version)? 2(?: 0)?", r"lgpl ?v?2(?: 0)?"),
    ("lgpl-2.1", r"gnu lesser general public license(?: version)? 2 1", r"lgpl ?v?2 1"),
    ("lgpl-3.0", r"gnu lesser general public license(?: version)? 3(?: 0)?", r"lgpl ?v?3(?: 0)?"),
    ("lppl-1.3c", r"latex project public license(?: version)? 1 3c?", r"lppl 1 3c?"),
    ("mit", r"mit license", r"mit"),
    ("mit-0", r"mit no attribution license", r"mit 0"),
    ("mpl-1.1", r"mozilla public license(?: version)? 1 1", r"mpl 1 1"),
    ("mpl-2.0", r"mozilla public license(?: version)? 2(?: 0)?", r"mpl 2(?: 0)?"),
    ("ms-pl", r"microsoft public license", r"ms pl"),
    ("ms-rl", r"microsoft reciprocal license", r"ms rl"),
    ("mulan-2.0", r"mulan permissive software license(?: version)? 2", r"mulanpsl 2 0"),
    ("ncsa", r"university of illinois ncsa open source license", r"ncsa"),
    ("odbl-1.0", r"open (?:data commons open )?database license(?: v?1 0)?", r"odbl(?: 1 0)?"),
    ("ofl-1.1", r"sil open font license(?: version)? 1 1", r"ofl 1 1"),
    ("osl-3.0", r"open software license(?: version)? 3(?: 0)?", r"osl 3 0"),
    ("php-3.01", r"php license(?: version)? 3 01", r"php 3 01"),
    ("postgresql", r"postgresql license", r"postgresql"),
    ("psf-2.0", r"python software foundation license(?: version)? 2", r"psf 2 0"),
    ("sspl-1.0", r"server side public license(?: version)? 1", r"sspl 1 0"),
    ("unlicense", r"the unlicense", r"unlicense"),
    ("upl-1.0", r"universal permissive license(?: version)? 1(?: 0)?", r"upl 1 0"),
    ("wtfpl", r"do what the fuck you want to public license", r"wtfpl"),
    ("zlib", r"zlib(?: libpng)? license", r"zlib"),
    ("zpl-2.1", r"zope public license(?: version)? 2 1", r"zpl 2 1"),
]
# The same for names without a version.
FAMILIES = [
    ("agpl", r"affero general public license", r"agpl"),
    ("apache", r"apache(?: software)? license", r"apache"),
    ("artistic", r"perl artistic license", r"artistic"),
    ("boost", r"boost software license", r"boost"),
    ("bsd", r"bsd(?: style)? license", r"bsd"),
    ("busl", r"business source license", r"busl"),
    ("cc-by", r"creative commons attribution", r"cc by"),
    ("cc-by-nc", r"creative commons attribution non ?commercial", r"cc by nc"),
    ("cc-by-nc-nd", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s", r"cc by nc nd"),
    ("cc-by-nc-sa", r"creative commons attribution non ?commercial share ?alike", r"cc by nc sa"),
    ("cc-by-nd", r"creative commons attribution no ?deriv(?:ative)?s", r"cc by nd"),
    ("cc-by-sa", r"creative commons attribution share ?alike", r"cc by sa"),
    ("cddl", r"common development and distribution license", r"cddl"),
    ("cecill", r"cecill(?: free software)? license", r"cecill"),
    ("cpl", r"common public license", r"cpl"),
    ("ecl", r"educational community license", r"ecl"),
    ("elastic", r"elastic license", r"elastic"),
    ("epl", r"eclipse public license", r"epl"),
    ("eupl", r"european union public licen[cs]e", r"eupl"),
    ("gfdl", r"gnu free documentation license", r"gfdl"),
    ("gpl", r"gnu general public license", r"gpl"),
    ("lgpl", r"gnu (?:lesser|library) general public license", r"lgpl"),
    ("lppl", r"latex project public license", r"lppl"),
    ("mpl", r"mozilla public license", r"mpl"),
    ("mulan", r"mulan permissive software license", r"mulanpsl"),
    ("ofl", r"sil open font license", r"ofl"),
    ("osl", r"the open software license", r"osl"),
    ("php", r"php license", r"php"),
    ("psf", r"python software foundation license", r"psf"),
    ("sspl", r"server side public license", r"sspl"),
    ("upl", r"universal permissive license", r"upl"),
    ("zpl", r"zope public license", r"zpl"),
]
_GRANT = r"permission is hereby granted free of charge"
_USE = r"permission to use copy modify and(?: or)? distribute this software"
_FSF = r"general public license as published by the free software foundation (?:either )?version"
# label, a word of the sentence, the sentence, certainty. The longest match at a place wins.
WORDING = [
    ("agpl-3.0", "affero", rf"gnu affero {_FSF} 3(?: 0)? of the license", 1.0),
    ("apache-2.0", "apache", r"in compliance with the license you may obtain a copy of the license at https? www apache org licenses license 2 0", 1.0),
    ("beerware", "beer", r"you can buy (?:me|us) a beer in return", 0.9),
    ("boost-1.0", "hereby", rf"{_GRANT} to any person or organization obtaining a copy", 1.0),
    ("bsd", "redistribution", r"redistribution and use (?:of this software )?in source and binary forms", 0.95),
    ("bsd-0-clause", "hereby", rf"{_USE} for any purpose with or without fee is hereby granted", 0.9),
    ("bsd-3-clause", "endorse", r"nor the names of (?:its|the|their) contributors may be used to endorse or promote products", 0.95),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment", 0.95),
    ("cc0-1.0", "deed", r"associated a work with this deed has dedicated the work to the public domain", 1.0),
    ("epl-1.0", "eclipse", r"available under the terms of the eclipse public license v ?1(?: 0)?", 1.0),
    ("epl-2.0", "eclipse", r"available under the terms of the eclipse public license v ?2(?: 0)?", 1.0),
    ("gpl-2.0", "gnu", rf"gnu {_FSF} 2(?: 0)? of the license", 1.0),
    ("gpl-2.0", "gnu", r"the gnu general public license is intended to guarantee your freedom to share and change free software", 0.95),
    ("gpl-3.0", "gnu", rf"gnu {_FSF} 3(?: 0)? of the license", 1.0),
    ("gpl-3.0", "copyleft", r"the gnu general public license is a free copyleft license for software and other kinds of works", 0.95),
    ("hpnd", "hereby", rf"{_USE} and its documentation for any purpose(?: and)?(?: with or)? without fee is hereby granted", 0.9),
    ("isc", "hereby", rf"{_USE} for any purpose with or without fee is hereby granted provided that", 1.0),
    ("lgpl-2.0", "library", rf"gnu library {_FSF} 2(?: 0)? of the license", 1.0),
    ("lgpl-2.1", "lesser", rf"gnu lesser {_FSF} 2 1 of the license", 1.0),
    ("lgpl-3.0", "lesser", rf"gnu lesser {_FSF} 3(?: 0)? of the license", 1.0),
    ("mit", "hereby", _GRANT, 0.7),
    ("mit", "hereby", rf"{_GRANT} to any person obtaining a copy of this software and associated documentation files", 1.0),
    ("ofl-1.1", "hereby", rf"{_GRANT} to any person obtaining a copy of the font software", 1.0),
    ("psf-2.0", "hereby", r"psf hereby grants licensee a nonexclusive royalty free world wide license", 1.0),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", 1.0),
    ("wtfpl", "fuck", r"you just do what the fuck you want to", 0.95),
    ("zlib", "liable", r"in no event will the authors? be held liable for any damages arising from the use of this software", 0.95),
]
PUBLIC_DOMAIN = ("public-domain", r"(?:released|dedicated|placed)(?: in)? ?(?:in)?to the public domain")
# Every phrase that a signature matches contains one of these.
MARKS = ["licen", "creative commons", "public domain", "is hereby granted", "redistribution and use", "to endorse or promote",
         "all advertising materials", "held liable for any", "a beer in return", "do what the fuck"]
# A word of each mark, for texts as they stand.
MARK_WORDS = ["licen", "creative", "domain", "hereby", "redistribution", "endorse", "advertising", "liable", "beer", "fuck"]


def signatures() -> list[tuple[int, str, str, str, float]]:
    """All rules as priority (smaller wins), label, the word a text must have, pattern and certainty."""
    out = []
    for label, name, short in LICENSES + FAMILIES:
        name = name.replace("(?: version)? ", "(?: version)? v? ?")
        licensed = r"licen[cs]ed under (?:the )?(?:terms of the )?"
        for priority, (phrase, word, certainty) in enumerate([
            (rf"spdx license identifier {short}(?: only| or later)?", "spdx", 1.0),
            (rf"{licensed}{name}(?: or(?: any)? later(?: version)?)?", None, 1.0),
            (name, None, 0.95),
            (rf"{licensed}{short}", "under", 0.9),
        ]):
            out.append((priority, label, word or _plain_word(name), phrase, certainty))
    out += [(0, label, word, sentence, certainty) for label, word, sentence, certainty in WORDING]
    out.append((0, PUBLIC_DOMAIN[0], "domain", PUBLIC_DOMAIN[1], 0.8))
    return out


def _plain_word(pattern: str) -> str:
    """The first word of a pattern that no optional part touches."""
    outside = re.sub(r"\([^()]*\)\??", " ", re.sub(r"\([^()]*\([^()]*\)[^()]*\)\??", " ", pattern))
    return next(word for word in outside.split() if word.isalpha())
