"""License detection: find text that matches a template exactly, apart from its optional and replaceable regions.

Texts and templates are tokenized into words, which are runs of ASCII letters, digits and non-ASCII
characters. Matching therefore ignores punctuation, line breaks and ASCII case.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from ledgerloom.llm.corpus import text_of
from ledgerloom.llm.license_templates import TEMPLATES, Template
from ledgerloom.llm.tasks import make_scalar_udf

DEFAULT_REPLACEABLE_WORDS = 20
_MARKUP_PATTERN = re.compile(
    r"<<(beginOptional|endOptional|var)\b(.*?)>>|((?:(?!<<).)+|<)", re.DOTALL
)
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_SCAN_RESULT_TYPE = """struct<n_words: long,
    matches: array<struct<label: string, kind: string, first_word: long, last_word: long, score: double>>>"""
_START_STATE = 1


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``matches`` of every row, without a shuffle.

    Each match has its template's ``label`` and ``kind``, zero-based ``first_word`` and ``last_word`` indices, and
    a ``score`` that approaches 1 as the template's required word count grows. A null or empty text has no words
    and no matches. Duplicate rows and null ids are kept; other columns are ignored.
    """
    scan_udf = make_scalar_udf(TokenAutomaton(templates).scan, _SCAN_RESULT_TYPE)
    return docs.select(
        "doc_id", scan_udf(text_of().cast("binary")).alias("scan")
    ).select("doc_id", "scan.*")


class TokenAutomaton:
    """A position automaton (NFA) over all templates. Each template word is a state, and state sets are bitmasks."""

    def __init__(self, templates: Sequence[Template]):
        self._successors = {_START_STATE: 0}
        self._states_of_word: dict[bytes, int] = {}
        self._wildcards = 0
        self._accepted: dict[int, tuple[Template, float]] = {}
        for template in templates:
            self._compile(template)
        self._finals = sum(self._accepted)
        self._openers = {
            word
            for word, states in self._states_of_word.items()
            if states & self._successors[_START_STATE]
        }

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return a text's word count and matches, excluding those contained in a match of the same template."""
        words = _tokenize(text)
        matches, max_end_by_template = [], {}
        for start in [
            index for index, word in enumerate(words) if word in self._openers
        ]:
            for (template, score), end in self._longest_from(words, start).items():
                if end > max_end_by_template.get(template, -1):
                    max_end_by_template[template] = end
                    matches.append((template.label, template.kind, start, end, score))
        return len(words), matches

    def _longest_from(
        self, words: list[bytes], start: int
    ) -> dict[tuple[Template, float], int]:
        match_ends = {}
        next_states = self._successors[_START_STATE]
        for index in range(start, len(words)):
            active_states = next_states & (
                self._states_of_word.get(words[index], 0) | self._wildcards
            )
            if not active_states:
                break
            next_states = 0
            for state in _iter_states(active_states):
                next_states |= self._successors[state]
                if state & self._finals:
                    match_ends[self._accepted[state]] = index
        return match_ends

    def _compile(self, template: Template) -> None:
        """Add a template to the automaton. ``end_states`` holds the states in which the prefix so far can end."""
        end_states = _START_STATE
        optional_stack = []
        num_required = 0
        for directive, attributes, literal in _MARKUP_PATTERN.findall(template.markup):
            if directive == "beginOptional":
                optional_stack.append(end_states)
            elif directive == "endOptional":
                if not optional_stack:
                    raise ValueError(
                        f"Template {template.label} ends an optional region that it never began"
                    )
                end_states |= optional_stack.pop()
            elif directive == "var":
                limit_match = re.search(r";words=(\d+)", attributes)
                # Exclude the start state: a match that began with a wildcard could begin anywhere.
                frontier = end_states & ~_START_STATE
                for _ in range(
                    int(limit_match[1]) if limit_match else DEFAULT_REPLACEABLE_WORDS
                ):
                    frontier = self._state_after(frontier)
                    self._wildcards |= frontier
                    end_states |= frontier
            for word in _tokenize(literal.encode()):
                end_states = self._state_after(end_states)
                self._states_of_word[word] = (
                    self._states_of_word.get(word, 0) | end_states
                )
                num_required += not optional_stack
        if optional_stack or not num_required:
            raise ValueError(
                f"Template {template.label} needs mandatory wording and an end to each optional region"
            )
        self._accepted |= dict.fromkeys(
            _iter_states(end_states & ~self._wildcards),
            (template, 1 - 0.5 ** (num_required / 2)),
        )

    def _state_after(self, predecessors: int) -> int:
        state = 1 << len(self._successors)
        self._successors[state] = 0
        for predecessor in _iter_states(predecessors):
            self._successors[predecessor] |= state
        return state


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _iter_states(states: int) -> Iterator[int]:
    while states:
        lowest_bit = states & -states
        yield lowest_bit
        states ^= lowest_bit
