"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps words to symbols, which pass through five composed transducers:

- *threat* rewrites a harm verb as a threat if it closely follows an intent cue;
- *negation* lowers the weight of an insult or threat that follows a negation;
- *reported speech* lowers the weight of one that is quoted or follows a reporting verb;
- *target* raises the weight of one that appears near a second-person reference;
- *insult* adds weight for repeated insults and accepts an abusive clause when it ends.

Weights are log odds. A clause's score is its highest word weight plus its total path weight, so
"you are an idiot", "you are not an idiot" and "they called me an idiot" score differently, and
"kill" on its own does not match.
"""

import re
from collections.abc import Mapping
from enum import IntEnum
from functools import cache, lru_cache, reduce
from typing import NamedTuple

import ahocorasick

from promolens.llm.transducers import Arc, Transducer, walk


class Symbol(IntEnum):
    WORD = 0
    INSULT = 1
    HARM = 2
    THREAT = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    SAYING = 7
    QUOTE = 8
    COMMA = 9
    STOP = 10
    LINE_END = 11
    MATCH = 12


# English cue words and punctuation. For other languages, pass custom cues to Grammar.
CUES = {
    Symbol.HARM: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle torture",
    Symbol.INTENT: "deserve deserves going gonna i'll shall should wanna want we'll will",
    Symbol.TARGET: "y'all you you'll you're your yours yourself yourselves",
    Symbol.NEGATION: "ain't aren't don't hardly isn't never nobody nor not wasn't won't wouldn't",
    Symbol.SAYING: "alleged called claimed claims quoted reported said says shouted told wrote",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.COMMA: ", but",
    Symbol.STOP: ". ! ? ;",
}

# Common English insults, with the log odds that a clause containing one is toxic. A trailing
# asterisk matches any suffix. Weights learned from labelled documents extend and override these.
SEED_INSULTS = {
    "asshole*": 2.0,
    "bastard*": 1.0,
    "cretin*": 1.5,
    "dimwit*": 1.5,
    "dumb": 0.0,
    "fool": 0.0,
    "idiot*": 1.5,
    "imbecile*": 1.5,
    "jerk": 0.0,
    "moron*": 1.5,
    "stupid": 0.0,
}

SHORTEST_STEM, LONGEST_STEM = 3, 10

_THREAT = 0.0
_NEGATED = -4.0
_REPORTED = -4.0
_TARGETED = 2.0
_HEAPED = 1.5
_INTENT_REACH = 4
_NEGATION_REACH = 3
_TARGET_REACH = 4
_ABUSE_SYMBOLS = (Symbol.INSULT, Symbol.THREAT)
_CLAUSE_DELIMITERS = (Symbol.STOP, Symbol.LINE_END)
_TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|[.!?;,"“”„«»\n]""")


def _decrement_window(reach: int, symbol: Symbol) -> int:
    """Return the number of tokens left in a cue's window after consuming ``symbol``."""
    return 0 if symbol in _CLAUSE_DELIMITERS else max(reach - 1, 0)


def _threat_transition(reach: int, symbol: Symbol) -> Arc:
    if symbol == Symbol.INTENT:
        return Arc(_INTENT_REACH, Symbol.WORD)
    if symbol == Symbol.HARM:
        return Arc(0, Symbol.THREAT, _THREAT) if reach else Arc(0, Symbol.WORD)
    return Arc(_decrement_window(reach, symbol), symbol)


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    if symbol == Symbol.NEGATION:
        return Arc(_NEGATION_REACH, Symbol.WORD)
    if symbol in _ABUSE_SYMBOLS and reach:
        return Arc(reach, symbol, _NEGATED)
    return Arc(
        0 if symbol == Symbol.COMMA else _decrement_window(reach, symbol), symbol
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    is_quoted, is_attributed = state
    weight = (
        _REPORTED if symbol in _ABUSE_SYMBOLS and (is_quoted or is_attributed) else 0.0
    )
    is_quoted = symbol != Symbol.LINE_END and is_quoted != (symbol == Symbol.QUOTE)
    is_attributed = symbol not in _CLAUSE_DELIMITERS and (
        is_attributed or symbol == Symbol.SAYING
    )
    return Arc((is_quoted, is_attributed), symbol, weight)


def _target_transition(state: tuple[str, int], symbol: Symbol) -> Arc:
    """Add weight when a target and an abusive word occur close together.

    The state holds the last category seen and its remaining window, or "both" after a match.
    """
    last_category, reach = state
    category = (
        "target"
        if symbol == Symbol.TARGET
        else "abuse" if symbol in _ABUSE_SYMBOLS else None
    )
    if symbol in _CLAUSE_DELIMITERS:
        return Arc(("neither", 0), symbol)
    if last_category == "both":
        return Arc(state, symbol)
    if category is None:
        return Arc((last_category, reach - 1) if reach > 1 else ("neither", 0), symbol)
    if reach and category != last_category:
        return Arc(("both", 0), symbol, _TARGETED)
    return Arc((category, _TARGET_REACH), symbol)


def _insult_transition(abusive: bool, symbol: Symbol) -> Arc:
    if symbol in _CLAUSE_DELIMITERS:
        return Arc(False, Symbol.MATCH if abusive else Symbol.STOP)
    if symbol in _ABUSE_SYMBOLS:
        return Arc(True, symbol, _HEAPED if abusive else 0.0)
    return Arc(abusive, Symbol.WORD)


@cache
def clause_machine() -> list[list[Arc]]:
    """Compose the five transducers into a single transition table."""
    cascade = (
        Transducer(0, _threat_transition),
        Transducer(0, _negation_transition),
        Transducer((False, False), _reported_speech_transition),
        Transducer(("neither", 0), _target_transition),
        Transducer(False, _insult_transition),
    )
    return reduce(Transducer.then, cascade).table(list(Symbol))


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def tokens_of(text: str) -> list[str]:
    """Split ``text`` into lowercase words and relevant punctuation, ending with a newline token."""
    return _TOKEN_PATTERN.findall(_normalize_text(text) + "\n")


def get_lexicon_patterns(word: str) -> list[str]:
    """Return the lexicon patterns that would match ``word``, most specific first."""
    stem_lengths = range(min(len(word), LONGEST_STEM), SHORTEST_STEM - 1, -1)
    return [word, *(word[:length] + "*" for length in stem_lengths)]


class Clause(NamedTuple):
    text: str
    weight: float


class Grammar:
    """Matches and scores abusive clauses using a lexicon of weighted ``insults`` and ``cues``."""

    def __init__(
        self, insults: Mapping[str, float], cues: Mapping[Symbol, str] = CUES
    ) -> None:
        self._insults = insults
        self._cues = {
            word: symbol for symbol, words in cues.items() for word in words.split()
        }
        self._cues["\n"] = Symbol.LINE_END
        self._openings = {pattern[:SHORTEST_STEM] for pattern in insults}
        self._symbol = lru_cache(maxsize=1 << 16)(self._look_up)
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in (*insults, *cues.get(Symbol.HARM, "").split()):
            self._triggers.add_word(word.removesuffix("*"))
        self._triggers.make_automaton()

    def read(self, text: str) -> list[str]:
        """Tokenize ``text``, or return an empty list if no word starts with an insult or harm verb.

        Such text cannot contain a matching clause, and the prefilter is much cheaper than tokenizing.
        """
        normalized = " " + _normalize_text(text)
        matches = self._triggers.iter(normalized) if len(self._triggers) else ()
        all_mid_word = all(
            normalized[end - length].isalnum() for end, length in matches
        )
        return [] if all_mid_word else tokens_of(text)

    def clauses(self, tokens: list[str]) -> list[Clause]:
        """Return the clauses accepted by the transducer, with their weights."""
        symbols = list(map(self._symbol, tokens))
        if {Symbol.INSULT, Symbol.HARM}.isdisjoint(symbols):
            return []
        clauses = []
        clause_start = 0
        path_weight = 0.0
        word_weights = []
        for i, (_, output, weight) in enumerate(walk(clause_machine(), symbols)):
            path_weight += weight
            if not output:
                continue
            if output in _ABUSE_SYMBOLS:
                word_weights.append(self._insult_weight(tokens[i]) or 0.0)
                continue
            if output == Symbol.MATCH:
                clauses.append(
                    Clause(
                        " ".join(tokens[clause_start:i]),
                        max(word_weights) + path_weight,
                    )
                )
            clause_start = i + 1
            path_weight = 0.0
            word_weights = []
        return clauses

    def _look_up(self, token: str) -> Symbol:
        if token in self._cues:
            return self._cues[token]
        return Symbol.WORD if self._insult_weight(token) is None else Symbol.INSULT

    def _insult_weight(self, token: str) -> float | None:
        if token[:SHORTEST_STEM] not in self._openings:
            return None
        return next(
            (
                self._insults[p]
                for p in get_lexicon_patterns(token)
                if p in self._insults
            ),
            None,
        )
