"""License notices found by templates compiled to token automata.

A template is wording with three kinds of markup: ``[[...]]`` may be left out,
``<<n>>`` stands for any 0 to n words, and ``a|b`` for one of these words.
Everything else must stand word for word, whatever its case and punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARKUP = re.compile(rf"\[\[|\]\]|<<(\d+)>>|{WORD.pattern}(?:\|{WORD.pattern})*")

#: Phrases that name a license, with its label.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: Creative Commons licenses by the terms of their names, short and long.
COMMONS = (
    ("by", "attribution"),
    ("by sa", "attribution sharealike"),
    ("by nd", "attribution noderivatives|noderivs"),
    ("by nc", "attribution noncommercial"),
    ("by nc sa", "attribution noncommercial sharealike"),
    ("by nc nd", "attribution noncommercial noderivatives|noderivs"),
)

#: GNU licenses by label and the words between "gnu" and "public license".
GNU = (("gpl", "general"), ("lgpl", "lesser|library general"), ("agpl", "affero general"))

#: First sentences of license texts.  They don't show whether the terms after them are the license's own.
OPENINGS = (
    (
        "mit opening",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files <<4>> to deal in <<1>> software without restriction",
    ),
    (
        "bsd opening",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
    ),
    (
        "isc opening",
        "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
)

BSD_SOURCE = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met [[1|a|i]] redistributions of source code must retain the above copyright notice this list "
    "of conditions and the following disclaimer "
)
BSD_BINARY = (
    "[[2|b|ii]] redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution "
)
BSD_ADVERTISING = (
    "[[3|c|iii]] all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement|acknowledgment this product includes software developed by <<30>> "
)
BSD_NAMES = (
    "[[3|4|c|d|iii|iv]] neither the name|names of <<20>> nor the names of <<6>> contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission "
)
BSD_AUTHOR = (
    "[[3|c|iii]] the name|names of <<20>> may not be used to endorse or promote products derived from this software without "
    "specific prior written permission "
)
BSD_DISCLAIMER = (
    "this software is provided by <<20>> as|“as is|is” and any express or implied warranties including but not limited to the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <<20>> be "
    "liable for any direct indirect incidental special exemplary or consequential damages including but not limited to "
    "procurement of substitute goods or services loss of use data or profits or business interruption however caused and on "
    "any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any "
    "way out of the use of this software even if advised of the possibility of such damage"
)

#: Whole license texts, from the grant to the end of the disclaimer.  Curly quotes belong to the words they touch.
TEXTS = (
    (
        "mit-text",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files [[the software|“software”]] to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
        "and this permission notice [[including the next paragraph]] shall be included in all copies or substantial portions "
        "of the software the software is provided as|“as is|is” without warranty of any kind express or implied including but not "
        "limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
        "<<20>> be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising "
        "from out of or in connection with the software or the use or other dealings in the software",
    ),
    ("bsd-2-clause-text", BSD_SOURCE + BSD_BINARY + BSD_DISCLAIMER),
    ("bsd-3-clause-text", BSD_SOURCE + BSD_BINARY + BSD_NAMES + BSD_DISCLAIMER),
    ("bsd-3-clause-text", BSD_SOURCE + BSD_BINARY + BSD_AUTHOR + BSD_DISCLAIMER),
    ("bsd-4-clause-text", BSD_SOURCE + BSD_BINARY + BSD_ADVERTISING + BSD_NAMES + BSD_DISCLAIMER),
    (
        "isc-text",
        "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies the software is "
        "provided as|“as is|is” and <<20>> disclaims|disclaim all warranties with regard to this software including all implied "
        "warranties of merchantability and fitness in no event shall <<20>> be liable for any special direct indirect or "
        "consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of "
        "contract negligence or other tortious action arising out of or in connection with the use or performance of this "
        "software",
    ),
)

#: Notices as license texts ask for them, and whole license texts.
NOTICES = (
    ("mit-notice", "[[this work is]] released under the [[terms of the]] mit license"),
    ("apache-2.0-notice", "licensed under the apache license version 2 0 [[the license]]"),
    *[
        (f"{label}-notice", wording.format(name))
        for label, name in GNU
        for wording in (
            "licensed under the [[terms of the]] gnu {} public license [[as published by the free software foundation]] [[either]] version",
            "[[redistribute it and or modify it]] under the terms of the gnu {} public license as published by the free software foundation "
            "[[either]] version",
        )
    ],
    *[
        (f"cc-{short.replace(' ', '-')}-notice", f"licensed under [[a|the]] [[creative commons]] {name} 1|2|3|4 0|1|5")
        for short, long in COMMONS
        for name in (f"cc {short}", long)
    ],
    ("cc0-notice", "licensed|marked under|with [[the]] [[creative commons]] cc0 1 0"),
    (
        "cc0-notice",
        "to the extent possible under law <<20>> has|have waived all copyright and related or neighboring rights to",
    ),
    *TEXTS,
)


@dataclass
class TokenAutomaton:
    """States reached word by word; ``words`` and ``free`` lead on, ``skips`` cost no word."""

    label: str
    words: list[tuple[tuple[str, ...], int] | None] = field(default_factory=list)
    free: dict[int, int] = field(default_factory=dict)
    skips: dict[int, list[int]] = field(default_factory=dict)
    required: set[str] = field(default_factory=set)

    @classmethod
    def compile(cls, label: str, template: str) -> TokenAutomaton:
        """Build the automaton of a template; raises ValueError where brackets don't pair."""
        made, opened = cls(label), []
        for mark in MARKUP.finditer(template):
            at = len(made.words)
            if mark[0] == "[[":
                opened.append(at)
            elif mark[0] == "]]":
                if not opened:
                    raise ValueError(f"unpaired ]] in template {label}")
                made.skips.setdefault(opened.pop(), []).append(at)
            elif mark[1]:
                end = at + int(mark[1])
                for state in range(at, end):
                    made.words.append(None)
                    made.free[state] = state + 1
                    made.skips.setdefault(state, []).append(end)
            else:
                choices = tuple(mark[0].split("|"))
                made.words.append((choices, at + 1))
                if not opened and len(choices) == 1:
                    made.required.add(mark[0])
        if opened or not made.required:
            raise ValueError(f"unpaired [[ or no fixed wording in template {label}")
        return made

    def closure(self, state: int) -> list[int]:
        """The state and all that skips lead to from there."""
        found = [state]
        for s in found:
            found += [t for t in self.skips.get(s, ()) if t not in found]
        return found

    def places(self, words: list[str]) -> list[tuple[int, int]]:
        """(start, end) of every accepted stretch, the shortest for each start; ends are exclusive.

        All starts advance together, one word at a time.
        """
        begin, final = self.closure(0), len(self.words)
        after = [self.closure(s) for s in range(final + 1)]
        first = {w for s in begin if s < final and self.words[s] for w in self.words[s][0]}
        live: set[tuple[int, int]] = set()
        found: dict[int, int] = {}
        for at, word in enumerate(words):
            if word in first:
                live.update((s, at) for s in begin if s < final and self.words[s])
            if not live:
                continue
            reached = set()
            for state, start in live:
                step = self.words[state] if state < final else None
                on = step[1] if step and word in step[0] else self.free.get(state)
                if on is not None and start not in found:
                    reached.update((s, start) for s in after[on])
            for state, start in reached:
                if state == final:
                    found[start] = at + 1
            live = {x for x in reached if x[1] not in found}
        return sorted(found.items())


def license_matches(
    text: Column,
    phrases: Iterable[tuple[str, str]] = PHRASES,
    openings: Iterable[tuple[str, str]] = OPENINGS,
    notices: Iterable[tuple[str, str]] = NOTICES,
) -> Column:
    """Struct of n_words and matches: label, start and end in words, and kind: phrase, opening or notice.

    A-Z count as a-z; words are runs of letters, digits and characters beyond
    ASCII.  Texts that lack a template's fixed words are passed over.  Null and
    empty texts have no words and no match.  The whole text is read.
    """
    templates = {"phrase": phrases, "opening": openings, "notice": notices}
    automata = [(TokenAutomaton.compile(*t), kind) for kind, ts in templates.items() for t in ts]
    longest_first = [(a, kind, sorted(a.required, key=len, reverse=True)) for a, kind in automata]

    def scan(text: str | None) -> tuple[int, list[tuple[str, int, int, str]]]:
        lower = (text or "").encode("utf-8", "replace").lower().decode("utf-8")
        words = WORD.findall(lower)
        likely = [(a, kind) for a, kind, needed in longest_first if all(w in lower for w in needed)]
        if not likely:
            return len(words), []
        there = set(words)
        found = [(s, e, a.label, kind) for a, kind in likely if a.required <= there for s, e in a.places(words)]
        return len(words), [(label, s, e, kind) for s, e, label, kind in sorted(found)]

    @F.pandas_udf("n_words long, matches array<struct<label: string, start: long, end: long, kind: string>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(scan, texts), columns=["n_words", "matches"])

    return scanned(text)
