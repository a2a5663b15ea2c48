"""License detection with ordered signature rules, in DataFrame functions only.

Texts are reduced to lower-case words with one space between. Rules whose keyword a text lacks are skipped. Of
detections inside one another the widest stays, and of those with the same extent the one of highest priority.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelytics.llm.spans import let, matches

#: Word characters are ASCII letters and digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases whose every place is reported, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licenses: label, keyword, and the names it goes by, as patterns over lower-case words. Names that also mean
#: something else, such as a program, are only taken with the word license.
LICENSES = [
    ("0bsd", "bsd", r"0bsd|zero clause bsd|bsd 0 clause"),
    ("afl-3.0", "academic", r"academic free license( (version|v))?( v?3( 0)?)?"),
    ("agpl-3.0", "affero", r"(gnu )?affero general public license( (version|v))?( v?3( 0)?)?"),
    ("apache-1.1", "apache", r"apache (software )?license( (version|v))? v?1 1"),
    ("apache-2.0", "apache", r"apache (software )?license ((version|v) )?v?2( 0)?|apache ((version|v) )?v?2( 0)? (software )?license"),
    ("artistic-2.0", "artistic", r"artistic license( (version|v))?( v?2( 0)?)?"),
    ("beerware", "beer", r"beer ?ware license"),
    ("blueoak-1.0.0", "blue", r"blue oak model license( 1 0 0)?"),
    ("bsd", "bsd", r"bsd (style )?license"),
    ("bsd-2-clause", "bsd", r"freebsd license|(simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)( license)?"),
    ("bsd-3-clause", "bsd", r"(new bsd|revised bsd|modified bsd|bsd 3 clause|3 clause bsd|three clause bsd)( license)?"),
    ("bsd-4-clause", "bsd", r"(original bsd|bsd 4 clause|4 clause bsd)( license)?"),
    ("bsl-1.0", "boost", r"boost software license( (version|v))?( v?1( 0)?)?"),
    ("busl-1.1", "business", r"business source license( (version|v))?( v?1 1)?"),
    ("cc-by-4.0", "by", r"cc by( 4 0)? license|cc by 4 0"),
    ("cc-by-4.0", "attribution", r"creative commons attribution( 4 0)?( international)?( public)?( license)?"),
    ("cc-by-nc-4.0", "nc", r"cc by nc( 4 0)?( license)?"),
    ("cc-by-nc-4.0", "noncommercial", r"creative commons attribution noncommercial( 4 0)?( international)?( license)?"),
    ("cc-by-nc-nd-4.0", "nd", r"cc by nc nd( 4 0)?( license)?"),
    ("cc-by-nc-sa-4.0", "sa", r"cc by nc sa( 4 0)?( license)?"),
    ("cc-by-nd-4.0", "nd", r"cc by nd( 4 0)?( license)?"),
    ("cc-by-sa-4.0", "sa", r"cc by sa( 4 0)?( license)?"),
    ("cc-by-sa-4.0", "sharealike", r"creative commons attribution sharealike( 4 0)?( international)?( license)?"),
    ("cc0-1.0", "cc0", r"cc0( 1 0)?( universal)?"),
    ("cddl-1.0", "common", r"common development and distribution license( (version|v))?( v?1( 0)?)?"),
    ("cecill-2.1", "cecill", r"cecill( free software)?( license)?( agreement)?( (version|v))?( v?2 1)?"),
    ("cpl-1.0", "common", r"common public license( (version|v))?( v?1( 0)?)?"),
    ("ecl-2.0", "educational", r"educational community license( (version|v))?( v?2( 0)?)?"),
    ("elastic-2.0", "elastic", r"elastic license( (version|v))?( v?2( 0)?)?"),
    ("epl-1.0", "eclipse", r"eclipse public license( (version|v))? v?1( 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license( (version|v))?( v?2( 0)?)?"),
    ("eupl-1.2", "european", r"european union public licen[cs]e( (version|v))?( v?1 2)?"),
    ("fdl-1.3", "documentation", r"(gnu )?free documentation license( (version|v))?( v?1 \d)?"),
    ("gpl", "general", r"(gnu )?general public license"),
    ("gpl-1.0", "general", r"(gnu )?general public license (version |v ?)?1( 0)?"),
    ("gpl-2.0", "general", r"(gnu )?general public license (version |v ?)?2( 0)?"),
    ("gpl-3.0", "general", r"(gnu )?general public license (version |v ?)?3( 0)?"),
    ("gpl-2.0", "gpl", r"(gnu )?gpl ?v?2( 0)?"),
    ("gpl-3.0", "gpl", r"(gnu )?gpl ?v?3( 0)?"),
    ("hpnd", "historical", r"historical permission notice and disclaimer"),
    ("isc", "isc", r"isc license"),
    ("json", "json", r"json license"),
    ("lgpl", "lesser", r"(gnu )?lesser general public license"),
    ("lgpl-2.1", "lesser", r"(gnu )?lesser general public license (version |v ?)?2 1"),
    ("lgpl-3.0", "lesser", r"(gnu )?lesser general public license (version |v ?)?3( 0)?"),
    ("lgpl-2.1", "lgpl", r"(gnu )?lgpl ?v?2 1"),
    ("lgpl-3.0", "lgpl", r"(gnu )?lgpl ?v?3( 0)?"),
    ("libpng", "libpng", r"libpng license"),
    ("lppl-1.3c", "latex", r"latex project public license( (version|v))?( v?1 3c?)?"),
    ("mit", "mit", r"mit license"),
    ("mit", "expat", r"expat license"),
    ("mit-0", "mit", r"mit no attribution( license)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license( (version|v))? v?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license( (version|v))?( v?2( 0)?)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("ncsa", "ncsa", r"(university of illinois )?ncsa open source license"),
    ("odbl-1.0", "database", r"(open data commons )?open database license( (version|v))?( v?1( 0)?)?"),
    ("odc-by-1.0", "commons", r"open data commons attribution license( (version|v))?( v?1( 0)?)?"),
    ("ofl-1.1", "font", r"(sil )?open font license( (version|v))?( v?1 1)?"),
    ("openssl", "openssl", r"openssl license"),
    ("osl-3.0", "open", r"open software license( (version|v))?( v?3( 0)?)?"),
    ("php-3.01", "php", r"php license( (version|v))?( v?3 01)?"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("psf-2.0", "python", r"python software foundation license( (version|v))?( v?2( 0)?)?"),
    ("rail", "responsible", r"(creativeml )?(open )?responsible ai license"),
    ("ruby", "ruby", r"ruby license"),
    ("sspl-1.0", "server", r"server side public license( (version|v))?( v?1( 0)?)?"),
    ("unlicense", "unlicense", r"(the )?unlicense"),
    ("upl-1.0", "universal", r"universal permissive license( (version|v))?( v?1( 0)?)?"),
    ("vim", "vim", r"vim license"),
    ("w3c", "w3c", r"w3c software (notice and )?license"),
    ("wtfpl", "want", r"do what the fuck you want to public license"),
    ("x11", "x11", r"x11 license"),
    ("zlib", "zlib", r"zlib( libpng)? license"),
    ("zpl-2.1", "zope", r"zope public license( (version|v))?( v?2 1)?"),
]

#: SPDX ids and short names: label, keyword, and a pattern over lower-case words. Outside a tag or a grant they may mean
#: something else.
SHORT_NAMES = [
    ("0bsd", "0bsd", r"0bsd"),
    ("afl-3.0", "afl", r"afl v?3( 0)?"),
    ("agpl-3.0", "agpl", r"(gnu )?agpl ?(version )?v?3( 0)?( only| or later)?"),
    ("apache-1.1", "apache", r"apache v?1 1"),
    ("apache-2.0", "apache", r"apache (version )?v?2( 0)?"),
    ("artistic-2.0", "artistic", r"artistic v?2( 0)?"),
    ("beerware", "beerware", r"beerware"),
    ("blueoak-1.0.0", "blueoak", r"blueoak 1 0 0"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause"),
    ("bsl-1.0", "bsl", r"bsl 1 0"),
    ("busl-1.1", "busl", r"busl 1 1"),
    ("cc-by-4.0", "cc", r"cc by 4 0"),
    ("cc-by-nc-4.0", "cc", r"cc by nc 4 0"),
    ("cc-by-nc-nd-4.0", "cc", r"cc by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc", r"cc by nc sa 4 0"),
    ("cc-by-nd-4.0", "cc", r"cc by nd 4 0"),
    ("cc-by-sa-4.0", "cc", r"cc by sa 4 0"),
    ("cc0-1.0", "cc0", r"cc0( 1 0)?"),
    ("cddl-1.0", "cddl", r"cddl v?1( 0)?"),
    ("cecill-2.1", "cecill", r"cecill v?2 1"),
    ("cpl-1.0", "cpl", r"cpl v?1( 0)?"),
    ("ecl-2.0", "ecl", r"ecl v?2( 0)?"),
    ("elastic-2.0", "elastic", r"elastic v?2( 0)?"),
    ("epl-1.0", "epl", r"epl v?1( 0)?"),
    ("epl-2.0", "epl", r"epl v?2( 0)?"),
    ("eupl-1.2", "eupl", r"eupl v?1 2"),
    ("fdl-1.3", "fdl", r"(gnu )?g?fdl v?1 3( only| or later)?"),
    ("gpl", "gpl", r"(gnu )?gpl"),
    ("gpl-1.0", "gpl", r"(gnu )?gpl ?(version )?v?1( 0)?( only| or later)?"),
    ("gpl-2.0", "gpl", r"(gnu )?gpl ?(version )?v?2( 0)?( only| or later)?"),
    ("gpl-3.0", "gpl", r"(gnu )?gpl ?(version )?v?3( 0)?( only| or later)?"),
    ("hpnd", "hpnd", r"hpnd"),
    ("isc", "isc", r"isc"),
    ("json", "json", r"json"),
    ("lgpl", "lgpl", r"(gnu )?lgpl"),
    ("lgpl-2.1", "lgpl", r"(gnu )?lgpl ?(version )?v?2 1( only| or later)?"),
    ("lgpl-3.0", "lgpl", r"(gnu )?lgpl ?(version )?v?3( 0)?( only| or later)?"),
    ("libpng", "libpng", r"libpng( 2 0)?"),
    ("lppl-1.3c", "lppl", r"lppl v?1 3c"),
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("mit-0", "mit", r"mit 0"),
    ("mpl-1.1", "mpl", r"mpl v?1 1"),
    ("mpl-2.0", "mpl", r"mpl v?2( 0)?( no copyleft exception)?"),
    ("ms-pl", "ms", r"ms pl"),
    ("ms-rl", "ms", r"ms rl"),
    ("ncsa", "ncsa", r"ncsa"),
    ("odbl-1.0", "odbl", r"odbl( v?1( 0)?)?"),
    ("odc-by-1.0", "odc", r"odc by( v?1( 0)?)?"),
    ("ofl-1.1", "ofl", r"(sil )?ofl v?1 1( no rfn| rfn)?"),
    ("openssl", "openssl", r"openssl"),
    ("osl-3.0", "osl", r"osl v?3( 0)?"),
    ("php-3.01", "php", r"php 3 01"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf-2.0", "psf", r"psf 2 0"),
    ("ruby", "ruby", r"ruby"),
    ("sspl-1.0", "sspl", r"sspl( v?1( 0)?)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1.0", "upl", r"upl( v?1( 0)?)?"),
    ("vim", "vim", r"vim"),
    ("w3c", "w3c", r"w3c"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("x11", "x11", r"x11"),
    ("zlib", "zlib", r"zlib"),
    ("zpl-2.1", "zpl", r"zpl v?2 1"),
]

#: Short names that programs, formats or organizations share; a grant of these must say "licensed".
SHARED_NAMES = {"json", "openssl", "postgresql", "ruby", "vim", "w3c", "x11"}

TAG = r"spdx license identifier "
VERBS = r"licensed|released|distributed|published|available|provided|made available"
TERMS = r"(?:the |an? )?(?:terms of (?:the )?)?"
#: What comes before a further license in expressions such as "Apache-2.0 OR MIT".
JOINT = r"(?:license identifier [a-z0-9]+|(?:apache|bsd|[al]?gpl|mpl|epl|cc0)(?: version)?(?: v?[0-9]){1,3}(?: clause| only| or later)?) (?:or|and) "

#: Ways to refer to a license: priority, how the match begins, and a pattern between that and the name. A bare name begins anyhow.
FORMS = [
    (95, TAG, ""),
    (90, rf"(?:{VERBS}) under ", TERMS),
    (60, "", ""),
]

#: Phrases of license texts and notices without a name: label, keyword, pattern, priority.
TEXTS = [
    ("apache-2.0", "apache", r"apache org licenses license 2 0", 80),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission", 85),
    ("cc0-1.0", "dedicated", r"dedicated (all copyright .{1,80} )?to the public domain", 70),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license", 80),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 85),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy", 85),
    ("proprietary", "reserved", r"all rights reserved (no part of|(any )?(unauthorized|unauthorised|reproduction|copying|redistribution)|do not (copy|distribute|share))", 40),
    ("proprietary", "confidential", r"confidential and proprietary", 50),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain", 85),
    ("zlib", "altered", r"altered source versions must be plainly marked as such", 80),
]

#: Every rule's matches hold one of these; other texts are only counted.
ANCHORS = (r"(?i)licen[cs]e|(?:released|distributed|published|available|provided)\W+under|[me]pl\W+(?:version\W+)?v?[0-9]|apache|bsd|cecill|gpl|cc0|cc\W+by|creative\W+commons|no\W+attribution|permission|redistribute|public\W+domain"
           r"|rights\W+reserved|confidential|altered")


class Rule(NamedTuple):
    """Texts that lack ``keyword`` or ``begins``, a pattern that many rules share, are not searched."""

    label: str
    keyword: str
    pattern: str
    priority: int
    begins: str = ""


def signature_rules() -> list[Rule]:
    """All rules: each license's names and short names in each form, then the phrases of license texts."""
    rules = [Rule(label, word, f"{begins}{between}(?:{name})", priority, begins) for label, word, name in LICENSES for priority, begins, between in FORMS]
    for label, word, name in SHORT_NAMES:
        verbs = "licensed" if label in SHARED_NAMES else VERBS
        rules += [Rule(label, word, f"{TAG}(?:{name})", 95, TAG), Rule(label, word, f"(?:{verbs}) under {TERMS}(?:{name})", 90, FORMS[1][1]),
                  Rule(label, word, f"{JOINT}(?:{name})", 90, JOINT)]
    return rules + [Rule(*t) for t in TEXTS]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase(text: Column, n_words: Column, phrase: str, label: str) -> Column:
    """Number of places of a phrase, its first and last place in words, and its label if there is one."""

    def places(parts: Column) -> Column:
        n = F.size(parts) - 1
        last = n_words - (_spaces(F.element_at(parts, -1)) - 1) - len(phrase.split())
        return F.struct(n.cast("long").alias("n"), F.when(n > 0, _spaces(parts[0]).cast("long")).alias("first"),
                        F.when(n > 0, last.cast("long")).alias("last"), F.when(n > 0, label).alias("label"))

    return let(F.split(text, F.lit(f" {phrase}(?= )"), -1), places)


def _detections(text: Column, rules: list[Rule]) -> Column:
    """What the rules find in a text of single-spaced words, without what lies inside another detection."""
    unfound = F.array().cast("array<struct<start:int,behind:int,after:int,label:string>>")

    def apply(rule: Column) -> Column:
        return F.transform(matches(text, rule["pattern"]), lambda m: F.struct(
            m["start"].alias("start"), (-m["stop"]).alias("behind"), (-rule["priority"]).alias("after"), rule["label"].alias("label")))

    def search(begins: str) -> Column:
        table = F.array(*(F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"),
                                   F.lit(r.priority).alias("priority")) for r in rules if r.begins == begins))
        hits = F.flatten(F.transform(F.filter(table, lambda r: F.contains(text, r["keyword"])), apply))
        return F.when(text.rlike(begins), hits).otherwise(unfound) if begins else hits

    found = F.array_sort(F.flatten(F.array(*(search(b) for b in dict.fromkeys(r.begins for r in rules)))) if rules else unfound)
    none = F.array().cast("array<struct<label:string,start:int,stop:int,priority:int>>")

    def keep(done: Column, d: Column) -> Column:
        one = F.struct(d["label"].alias("label"), d["start"].alias("start"), (-d["behind"]).alias("stop"), (-d["after"]).alias("priority"))
        wider = -d["behind"] > done["stop"]
        return F.struct(F.greatest(done["stop"], -d["behind"]).alias("stop"),
                        F.when(wider, F.array_append(done["kept"], one)).otherwise(done["kept"]).alias("kept"))

    return F.aggregate(found, F.struct(F.lit(0).alias("stop"), none.alias("kept")), keep)["kept"]


def license_scan(text: Column, rules: list[Rule] | None = None) -> Column:
    """Scans a string column for licenses. Returns a struct with

    - ``n_words``: words of the text;
    - ``phrases``: for each of ``PHRASES``, the number of places, the first and last in words from 0, and the label;
    - ``detections``: label, start, stop and priority of what the rules find, positions in characters of the text
      with its words lower-cased and single-spaced.

    Null texts are scanned as empty ones. Repeated mentions are detected each.
    """
    rules = signature_rules() if rules is None else rules
    text = F.coalesce(text, F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    n_words = F.regexp_count(text, F.lit(WORD)).cast("long")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, upper, lower), GAP, " ")), F.lit(" "))
    kind = "struct<phrases:array<struct<n:bigint,first:bigint,last:bigint,label:string>>,detections:array<struct<label:string,start:int,stop:int,priority:int>>>"
    found = let(words, lambda t: F.struct(F.array(*(_phrase(t, n_words, p, label) for p, label in PHRASES.items())).alias("phrases"),
                                          _detections(t, rules).alias("detections")).cast(kind))
    found = F.when(text.rlike(ANCHORS), found).otherwise(F.struct(F.array().alias("phrases"), F.array().alias("detections")).cast(kind))
    return F.struct(n_words.alias("n_words"), found["phrases"].alias("phrases"), found["detections"].alias("detections"))
