"""A weighted finite-state grammar for detecting abusive clauses.

Words are mapped to a few classes. Five small transducers over those classes are composed into one:
insults and threats emit hits, negation and reported speech down-weight them, and a target
up-weights the whole clause. For example, "you are an idiot" scores 2, "you are not an idiot" 0.2,
"she called him an idiot" 0.5, "I will kill you" 4 and "kill the process" 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import accumulate

from tallyhouse.llm.transducers import Transducer

WORD = "w"
LINK = "l"
STRESS = "s"
TARGET = "t"
NEGATION = "n"
REPORT = "r"
INSULT = "i"
INTENT = "f"
VIOLENCE = "v"
QUOTE = "q"
END = "e"
INSULT_HIT, THREAT_HIT = "I", "T"
ALPHABET = "wlstnrifvqeIT"
HIT_NAMES = {INSULT_HIT: "insult", THREAT_HIT: "threat"}

# Lexicon for each word class, in English, German, French and Spanish. Only common insults are
# listed; others are learned from labelled documents.
CLASS_WORDS = {
    LINK: "a an the am is are was were be being to just even ever bist ein eine es un une una",
    STRESS: "so such very really total totally complete completely absolute utter utterly fucking",
    TARGET: "you your yours yourself ya him her them everyone dich dir euch toi vous eres usted",
    NEGATION: "not never no nobody hardly cannot nicht kein keine nie pas jamais nunca",
    REPORT: "said says wrote writes called calls claimed quoted reported sagte nannte disait dijo",
    INTENT: "will shall gonna going should must deserve deserves hope go werde vais voy",
    VIOLENCE: "kill murder hurt stab shoot strangle beat punch die töten umbringen tuer matar",
    INSULT: """idiot idiots idiotic moron morons imbecile cretin stupid dumb dumbass loser losers
        pathetic worthless scum scumbag jerk bastard asshole bitch dummkopf arschloch trottel
        imbécile crétin connard abruti idiota estúpido imbécil gilipollas""",
}
STRESSED = 1.25
THREATENING = 2.0
NEGATED = 0.1
REPORTED = 0.25
TARGETED = 2.0


def insults(stressed: bool, symbol: str) -> tuple[bool, str, float]:
    """Emit a hit for each insult, weighted higher after an intensifier ("such a", "utterly")."""
    if symbol == INSULT:
        return False, INSULT_HIT, STRESSED if stressed else 1.0
    return symbol == STRESS or (stressed and symbol == LINK), symbol, 1.0


def threats(seen: str, symbol: str) -> tuple[str, str, float]:
    """Emit a hit for violence with both intent and a target: "will hurt you", "you should die"."""
    if symbol in (LINK, STRESS, NEGATION) or seen.endswith(symbol):
        return seen, symbol, 1.0
    patterns = (INTENT + VIOLENCE + TARGET, TARGET + INTENT + VIOLENCE)
    if seen + symbol in patterns:
        return "", THREAT_HIT, THREATENING
    prefixes = (
        seq
        for seq in (seen + symbol, symbol)
        if any(p.startswith(seq) for p in patterns)
    )
    return next(prefixes, ""), symbol, 1.0


def negation(reach: int, symbol: str) -> tuple[int, str, float]:
    """Down-weight hits in a negation's scope, which ends at the second ``WORD`` or clause end."""
    if symbol == NEGATION:
        return 2, symbol, 1.0
    if symbol in HIT_NAMES:
        return reach, symbol, NEGATED if reach else 1.0
    return 0 if symbol == END else max(reach - (symbol == WORD), 0), symbol, 1.0


def reported_speech(
    state: tuple[bool, bool], symbol: str
) -> tuple[tuple[bool, bool], str, float]:
    """Down-weight hits in quotes or after a reporting verb, as they are someone else's words."""
    reported, quoted = state
    if symbol == END:
        return (False, False), symbol, 1.0
    weight = REPORTED if symbol in HIT_NAMES and (reported or quoted) else 1.0
    return (reported or symbol == REPORT, quoted != (symbol == QUOTE)), symbol, weight


def targets(addressed: bool, symbol: str) -> tuple[bool, str, float]:
    """Up-weight the final arc of a clause that is directed at someone."""
    if symbol == END:
        return False, symbol, TARGETED if addressed else 1.0
    return addressed or symbol in (TARGET, THREAT_HIT), symbol, 1.0


def build_stages() -> list[Transducer]:
    rules = (
        (False, insults),
        ("", threats),
        (0, negation),
        ((False, False), reported_speech),
        (False, targets),
    )
    return [
        Transducer.from_rule(ALPHABET, initial_state, rule)
        for initial_state, rule in rules
    ]


_TOKEN = re.compile(r"""[^\W\d_]+(?:['’](?:t|ll)\b)?|["“”„«»]""")
_CLAUSE = re.compile(r"""[^.!?;\n]*(?:[.!?;\n]+(?:["”»](?!\w))?|$)""")
_WORD_CACHE_SIZE = 500_000


class WordClassCache(dict):
    """Maps lower-case tokens to word classes, computed and cached on first lookup."""

    def __init__(self, words: frozenset[str], stems: frozenset[str]):
        lexicon = {
            word: word_class
            for word_class, text in CLASS_WORDS.items()
            for word in text.split()
        }
        self._listed = (
            dict.fromkeys(words, INSULT) | lexicon | dict.fromkeys('"“”„«»', QUOTE)
        )
        self._stems = stems
        self._stem_lengths = sorted({len(stem) for stem in stems})

    def __missing__(self, token: str) -> str:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if token in self._listed:
            word_class = self._listed[token]
        elif "'" in token or "’" in token:
            word_class = NEGATION if token.endswith("t") else INTENT
        else:
            word_class = (
                INSULT
                if any(token[:n] in self._stems for n in self._stem_lengths)
                else WORD
            )
        self[token] = word_class
        return word_class


def find_abusive_clauses(
    text: str, word_classes: Mapping[str, str], grammar: Transducer
) -> Iterator[tuple[int, int, list[str], float]]:
    """Yield the start offset, end offset, hit kinds and score of each clause that contains a hit.

    Each hit contributes its own arc weight multiplied by the weight of the clause's final arc.
    """
    clauses = _CLAUSE.findall(text)
    for clause, end in zip(clauses, accumulate(map(len, clauses))):
        symbols = "".join(
            [word_classes[token] for token in _TOKEN.findall(clause.lower())]
        )
        if INSULT not in symbols and VIOLENCE not in symbols:
            continue
        *outputs, (_, final_weight) = grammar.transduce(symbols + END)
        if hits := [
            (symbol, weight) for symbol, weight in outputs if symbol in HIT_NAMES
        ]:
            kinds = sorted({HIT_NAMES[symbol] for symbol, _ in hits})
            yield end - len(clause), end, kinds, final_weight * sum(
                weight for _, weight in hits
            )


def build_grammar() -> Transducer:
    return reduce(Transducer.compose, build_stages())
