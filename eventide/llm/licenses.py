"""License scans by ordered signature rules.

Texts are reduced to lower-case words joined by single blanks.  Each rule is a
regular expression over those words, tried only where its keyword occurs.  A
detection that lies inside another one of the same or a higher level is
dropped, so "apache license" gives way to "apache license version 2 0".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that are always reported, wherever their words stand consecutively, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Every match of a base phrase or rule contains one of these, so texts without any need no rule.
ROOTS = (
    "licen", "copyright", "gpl", " cc", "commons", "public domain", "permission", "redistribution", "bsd", "mpl", "wtfpl",
    "proprietary", "commercial", "rights reserved", "©", "alle rechte", "tous droits", "todos los derechos",
)

#: level, keyword and label of a group of rules, then one rule a line.
#: Level 3: a license with its version or its own wording; 2: a license by name; 1: a general notice.
RULES = r"""
3 apache apache-2.0
  apache (?:software )?licen[sc]e (?:version |v )?2(?: 0)?
  apache 2(?: 0)? licen[sc]ed?
  licen[sc]ed under (?:the )?apache (?:license )?(?:version )?2(?: 0)?
  www apache org licenses license 2 0
  spdx license identifier apache 2 0
3 apache apache-1.1
  apache (?:software )?licen[sc]e (?:version |v )?1 1
3 apache apache-1.0
  apache (?:software )?licen[sc]e (?:version |v )?1 0
2 apache apache
  apache (?:software )?licen[sc]e
  licen[sc]ed to the apache software foundation
  apache software foundation asf under one or more contributor license agreements
3 mit mit
  (?:released|licen[sc]ed|distributed|available|provided) under (?:the )?(?:terms of the )?mit licen[sc]e
  the mit license mit
  licen[sc]e mit
  spdx license identifier mit
  opensource org licenses mit(?: license)?(?: php)?
2 mit mit
  mit licen[sc]ed?
  mit x11 licen[sc]e
  expat licen[sc]e mit
3 permission mit
  permission is hereby granted free of charge to any person obtaining a copy
  the above copyright notice and this permission notice shall be included in all copies
3 permission isc
  permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
2 isc isc
  isc licen[sc]ed?
  spdx license identifier isc
3 gpl gpl-3.0
  gnu gpl (?:version |v ?)?3(?: 0)?
  gpl v?3(?: 0)?(?: or later| only)?
  gplv3
  spdx license identifier gpl 3 0(?: or later| only)?
3 gpl gpl-2.0
  gnu gpl (?:version |v ?)?2(?: 0)?
  gpl v?2(?: 0)?(?: or later| only)?
  gplv2
  spdx license identifier gpl 2 0(?: or later| only)?
3 gpl lgpl-3.0
  lgpl (?:version )?v?3(?: 0)?(?: or later| only)?
  lgplv3
3 gpl lgpl-2.1
  lgpl (?:version )?v?2 1(?: or later| only)?
  lgplv2 1
3 gpl agpl-3.0
  agpl (?:version )?v?3(?: 0)?(?: or later| only)?
  agplv3
2 gpl lgpl
  (?:gnu )?lgpl
2 gpl agpl
  (?:gnu )?agpl
2 gpl gpl
  (?:gnu )?gpl
3 general~public gpl-3.0
  gnu general public licen[sc]e (?:gpl )?(?:as published by the free software foundation )?(?:either )?(?:version |v )?3(?: 0)?
3 general~public gpl-2.0
  gnu general public licen[sc]e (?:gpl )?(?:as published by the free software foundation )?(?:either )?(?:version |v )?2(?: 0)?
3 general~public gpl-1.0
  gnu general public licen[sc]e (?:gpl )?(?:version |v )?1(?: 0)?
3 general~public lgpl-3.0
  gnu (?:lesser|library) general public licen[sc]e (?:lgpl )?(?:as published by the free software foundation )?(?:either )?(?:version |v )?3(?: 0)?
3 general~public lgpl-2.1
  gnu (?:lesser|library) general public licen[sc]e (?:lgpl )?(?:as published by the free software foundation )?(?:either )?(?:version |v )?2 1
3 general~public lgpl-2.0
  gnu (?:lesser|library) general public licen[sc]e (?:lgpl )?(?:version |v )?2 0
3 general~public agpl-3.0
  gnu affero general public licen[sc]e (?:agpl )?(?:as published by the free software foundation )?(?:either )?(?:version |v )?3(?: 0)?
2 general~public lgpl
  (?:gnu )?(?:lesser|library) general public licen[sc]e
2 general~public agpl
  (?:gnu )?affero general public licen[sc]e
2 general~public gpl
  (?:gnu )?general public licen[sc]e
3 documentation gfdl-1.3
  gnu free documentation licen[sc]e (?:gfdl )?(?:version |v )?1 3
3 documentation gfdl-1.2
  gnu free documentation licen[sc]e (?:gfdl )?(?:version |v )?1 2
2 documentation gfdl
  (?:gnu )?free documentation licen[sc]e
2 bsd bsd
  bsd (?:style )?licen[sc]ed?
  berkeley software distribution licen[sc]e
3 bsd bsd-2-clause
  (?:bsd 2|2|two) clause (?:bsd )?licen[sc]e
  simplified bsd licen[sc]e
  freebsd licen[sc]e
  spdx license identifier bsd 2 clause
3 bsd bsd-3-clause
  (?:bsd 3|3|three) clause (?:bsd )?licen[sc]e
  (?:new|modified|revised) bsd licen[sc]e
  spdx license identifier bsd 3 clause
3 bsd bsd-4-clause
  (?:bsd 4|4|four) clause (?:bsd )?licen[sc]e
  original bsd licen[sc]e
3 bsd 0bsd
  zero clause bsd(?: licen[sc]e)?
  0bsd
3 redistribution bsd
  redistribution and use in source and binary forms with or without modification are permitted
  redistributions of source code must retain the above copyright notice
  redistributions in binary form must reproduce the above copyright notice
3 mozilla mpl-2.0
  mozilla public licen[sc]e (?:version |v )?2(?: 0)?
3 mozilla mpl-1.1
  mozilla public licen[sc]e (?:version |v )?1 1
2 mozilla mpl
  mozilla public licen[sc]e
  mozilla org mpl
3 mpl mpl-2.0
  mpl (?:version |v )?2(?: 0)?
  spdx license identifier mpl 2 0
3 eclipse epl-2.0
  eclipse public licen[sc]e (?:version |v )?2(?: 0)?
3 eclipse epl-1.0
  eclipse public licen[sc]e (?:version |v )?1(?: 0)?
2 eclipse epl
  eclipse public licen[sc]e
2 eclipse edl
  eclipse distribution licen[sc]e
3 european~union eupl-1.2
  european union public licen[sc]e (?:version |v )?1 2
2 european~union eupl
  european union public licen[sc]e
3 boost bsl-1.0
  boost software licen[sc]e(?: version)? 1 0
2 boost bsl
  boost software licen[sc]e
2 artistic artistic
  (?:perl )?artistic licen[sc]e
3 artistic artistic-2.0
  (?:perl )?artistic licen[sc]e (?:version )?2(?: 0)?
2 zlib zlib
  zlib(?: libpng)? licen[sc]e
2 python psf
  python software foundation licen[sc]e
  python licen[sc]e version [0-9]
2 php php
  php licen[sc]e(?: version 3 01?)?
2 ruby ruby
  ruby licen[sc]e
2 openssl openssl
  openssl(?: ssleay)? licen[sc]e
2 w3c w3c
  w3c (?:software|document) (?:notice and )?licen[sc]e
2 unicode unicode
  unicode (?:data files and software )?licen[sc]e(?: agreement)?
2 wtfpl wtfpl
  wtfpl
2 beerware beerware
  beerware licen[sc]e
2 academic afl
  academic free licen[sc]e(?: version)?(?: [0-9] [0-9])?
2 common~development cddl
  common development and distribution licen[sc]e(?: cddl)?(?: version)?(?: 1 [01])?
2 common~public cpl
  common public licen[sc]e(?: version)?(?: 1 0)?
2 microsoft ms-pl
  microsoft public licen[sc]e(?: ms pl)?
2 microsoft ms-rl
  microsoft reciprocal licen[sc]e(?: ms rl)?
2 open~font ofl
  (?:sil )?open font licen[sc]e(?: version)?(?: 1 [01])?
2 open~database odbl
  open database licen[sc]e(?: odbl)?(?: v?1 0)?
2 data~commons odc-by
  open data commons attribution licen[sc]e
2 data~commons pddl
  open data commons public domain dedication(?: and licen[sc]e)?
2 open~government ogl
  open government licen[sc]e(?: v?[123](?: 0)?)?
2 server~side sspl
  server side public licen[sc]e(?: sspl)?(?: version 1)?
2 business~source busl
  business source licen[sc]e(?: busl)?(?: 1 1)?
2 elastic elastic
  elastic licen[sc]e(?: 2 0)?
2 commons~clause commons-clause
  commons clause(?: licen[sc]e condition)?(?: v?1 0)?
2 responsible openrail
  responsible ai licen[sc]e
  open responsible ai licen[sc]e
2 llama llama
  llama (?:[23] )?community licen[sc]e(?: agreement)?
3 ~cc cc-by-nc-nd
  cc by nc nd(?: [1-4] [05])?
3 ~cc cc-by-nc-sa
  cc by nc sa(?: [1-4] [05])?
3 ~cc cc-by-nc
  cc by nc(?: [1-4] [05])?
3 ~cc cc-by-nd
  cc by nd(?: [1-4] [05])?
3 ~cc cc-by-sa
  cc by sa(?: [1-4] [05])?
2 ~cc cc-by
  cc by(?: [1-4] [05])?
3 ~cc0 cc0
  cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
3 creative~commons cc-by-nc-nd
  creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
  creativecommons org licenses by nc nd(?: [1-4] [05])?
3 creative~commons cc-by-nc-sa
  creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
3 creative~commons cc-by-nc
  creative commons attribution non ?commercial(?: [1-4] [05])?
3 creative~commons cc-by-nd
  creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
3 creative~commons cc-by-sa
  creative commons attribution share ?alike(?: [1-4] [05])?
3 creative~commons cc0
  creative commons (?:cc0|zero|public domain dedication)
2 creative~commons cc-by
  creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?
1 creative~commons cc
  creative commons(?: licen[sc]ed?)?
3 creativecommons cc-by-nc-sa
  creativecommons org licenses by nc sa(?: [1-4] [05])?
3 creativecommons cc-by-nc
  creativecommons org licenses by nc(?: [1-4] [05])?
3 creativecommons cc-by-sa
  creativecommons org licenses by sa(?: [1-4] [05])?
3 creativecommons cc-by
  creativecommons org licenses by(?: [1-4] [05])?
3 creativecommons cc0
  creativecommons org publicdomain zero(?: 1 0)?
3 public~domain public-domain
  (?:released|dedicated|placed|donated) (?:in)?to the public domain
  this is free and unencumbered software released into the public domain
  (?:is|are) in the public domain
  public domain dedication
2 public~domain public-domain
  public domain
2 unlicense unlicense
  (?:the )?unlicense
1 licensed licensed
  (?:dual |multi )?licensed (?:under|to|by|from|as)
1 license license
  (?:see|read) (?:the )?license(?: file| txt| md)?
  (?:subject to|terms of|under) (?:the |this |a )?license
  end user license agreement
  license agreement
1 licence license
  (?:subject to|terms of|under) (?:the |this |a )?licence
  (?:dual )?licenced under
2 proprietary proprietary
  proprietary (?:and confidential|licen[sc]e|software|information)
2 confidential proprietary
  confidential and proprietary
2 non~commercial non-commercial
  (?:for )?non commercial (?:use|purposes)(?: only)?
2 noncommercial non-commercial
  (?:for )?noncommercial (?:use|purposes)(?: only)?
2 all~rights reserved
  all rights reserved
1 rights~reserved some-rights
  (?:some|no) rights reserved
1 copyright copyright
  copyright (?:c |© )?(?:by )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})*
  (?:protected by|holders? of|infringes?) (?:the )?copyrights?
  copyright notice
1 © copyright
  ©(?: copyright)? ?(?:19|20)[0-9]{2}
1 alle~rechte reserved
  alle rechte vorbehalten
1 tous~droits reserved
  tous droits r[ée]serv[ée]s
1 todos~los~derechos reserved
  todos los derechos reservados
"""


def signature_rules(text: str = RULES) -> list[tuple[int, str, str, str]]:
    """(level, keyword, label, expression) of each rule, in order."""
    rules: list[tuple[int, str, str, str]] = []
    for line in text.strip("\n").splitlines():
        if line.startswith("  "):
            rules.append((*head, f"(?<= )(?:{line.strip()})(?= )"))
        else:
            level, keyword, label = line.split()
            head = (int(level), keyword.replace("~", " "), label)
    return rules


def _places(words: Column, expression: Column, level: Column, label: Column) -> Column:
    """Word ranges (end exclusive) of all matches: their first and last words are marked, then looked up."""
    marked = F.split(F.regexp_replace(words, expression, F.lit("\x01$0\x02")), " ")

    def at(has: object) -> Column:
        return F.filter(F.transform(marked, lambda w, i: F.when(has(w), i)), lambda i: i.isNotNull())

    pairs = F.arrays_zip(at(lambda w: w.startswith("\x01")).alias("a"), at(lambda w: w.endswith("\x02")).alias("b"))
    return F.transform(pairs, lambda p: F.struct((p["a"] - 1).alias("start"), (-p["b"]).alias("back"), (-level).alias("rank"), label.alias("label")))


def _keep_outer(places: Column) -> Column:
    """Labels of the detections that no other of their level or above holds, and the words that these cover.

    In order of start, longest and highest first, a detection is inside an
    earlier one exactly if some end of that level so far is not before its own.
    """
    start = F.expr("named_struct('ends', array(0, 0, 0), 'labels', cast(array() as array<string>), 'covered', 0)")

    def step(s: Column, p: Column) -> Column:
        end, level = -p["back"], -p["rank"]
        outer = end > F.element_at(s["ends"], level)
        ends = F.transform(s["ends"], lambda e, i: F.when(i < level, F.greatest(e, end)).otherwise(e))
        new = F.greatest(F.lit(0), end - F.greatest(p["start"], F.element_at(s["ends"], 1)))
        return F.struct(ends.alias("ends"), F.when(outer, F.array_union(s["labels"], F.array(p["label"]))).otherwise(s["labels"]).alias("labels"), (s["covered"] + new).alias("covered"))

    return F.aggregate(F.array_sort(places), start, step)


def scan_licenses(docs: DataFrame, text: str = "text", rules: str = RULES, roots: tuple[str, ...] = ROOTS) -> DataFrame:
    """Add ``n_words`` and ``license`` to each document.

    ``license`` has ``base`` (the starts and labels of the base phrases, in
    order), ``labels`` (distinct labels of all detections that stand, sorted)
    and ``covered`` (words inside detections).  Null and empty texts have no
    words and empty lists.  A-Z count as a-z; words end at ASCII characters
    other than letters and digits.
    """
    table = signature_rules(rules)
    known = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(keyword).alias("keyword"), F.lit(label).alias("label"), F.lit(e).alias("e")) for level, keyword, label, e in table])
    joined = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^0-9a-z\x{80}-\x{10FFFF}]+", " ")), F.lit(" "))
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "license")], joined.alias("joined words"))
    words = F.col("joined words")
    gate = F.lit(False)
    for root in roots:
        gate |= F.contains(words, F.lit(root))
    phrases = F.array(*[F.struct(F.lit(phrase).alias("phrase"), F.lit(label).alias("label")) for phrase, label in BASE.items()])
    base = F.array_sort(F.flatten(F.transform(F.filter(phrases, lambda p: F.contains(words, p["phrase"])), lambda p: F.transform(_places(words, F.concat(F.lit("(?<= )"), p["phrase"], F.lit("(?= )")), F.lit(1), p["label"]), lambda x: F.struct(x["start"].alias("start"), x["label"].alias("label"))))))
    found = F.flatten(F.transform(F.filter(known, lambda r: F.contains(words, r["keyword"])), lambda r: _places(words, r["e"], r["level"], r["label"])))
    kept = _keep_outer(found)
    n_words = F.when(words == "  ", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) - 1).cast("long")
    none = F.expr("named_struct('base', cast(array() as array<struct<start: int, label: string>>), 'kept', named_struct('ends', array(0, 0, 0), 'labels', cast(array() as array<string>), 'covered', 0))")
    scanned = rows.withColumn("n_words", n_words).withColumn("found signatures", F.when(gate, F.struct(base.alias("base"), kept.alias("kept"))).otherwise(none))
    labels = F.array_sort(F.array_union("`found signatures`.kept.labels", F.transform("`found signatures`.base", lambda b: b["label"])))
    return scanned.withColumn("license", F.struct(F.col("`found signatures`.base").alias("base"), labels.alias("labels"), F.col("`found signatures`.kept.covered").alias("covered"))).drop("found signatures", "joined words")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License signatures of every document; the score is the share of its words inside detections."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    base, starts = F.col("license.base"), F.transform("license.base", lambda b: b["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(base, lambda b: b["label"]))), ",").alias("base_labels"), F.array_join("license.labels", ",").alias("labels"),
        F.when(F.col("n_words") > 0, F.col("license.covered") / F.col("n_words")).otherwise(0.0).alias("score"),
    )
