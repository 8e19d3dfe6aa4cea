"""Compile SPDX licence templates into word-level nondeterministic finite automata (NFAs).

`<<beginOptional>>...<<endOptional>>` marks optional text and may be nested.
`<<var;name="...";match="...">>` marks replaceable text. If `match` has the form `phrase|phrase`, it matches one of
those phrases; otherwise it matches any words, up to as many as fit in a length bound like `.{0,80}`. All other
words are mandatory. Case, punctuation and line breaks are ignored, so a region cannot begin inside a word.
"""

import re

from marquee.llm.texts import plain_words

# Maximum number of words in a replaceable region whose pattern has no length bound.
DEFAULT_WILDCARD_WORDS = 40

_MARKUP_PATTERN = re.compile(r'<<(beginOptional|endOptional|var)((?:[^">]|"[^"]*")*)>>')
_ANY, _NOTHING = b"*", b""


class Automaton:
    """An NFA in which state i consumes `steps[i]` and moves to i + 1, or takes an epsilon transition in `skips[i]`.

    Epsilon transitions only lead forward, and the state after the last step is the accepting state.
    """

    def __init__(self, markup: str) -> None:
        self.steps: list[bytes] = []
        self.skips: dict[int, list[int]] = {}
        self.mandatory: set[bytes] = set()
        optional_stack, position = [], 0
        for tag in _MARKUP_PATTERN.finditer(markup):
            self._add_wording(
                markup[position : tag.start()], optional=bool(optional_stack)
            )
            position = tag.end()
            if tag[1] == "var":
                self._add_replaceable(tag[2])
            elif tag[1] == "beginOptional":
                optional_stack.append(len(self.steps))
                self.steps.append(_NOTHING)
                self._skip_here(optional_stack[-1])
            elif optional_stack:
                self._skip_here(optional_stack.pop())
            else:
                raise ValueError(
                    "a template ends an optional region that it did not begin"
                )
        self._add_wording(markup[position:], optional=False)
        if optional_stack or not self.mandatory:
            raise ValueError(
                "a template must end its optional regions and have mandatory wording"
            )

        # Epsilon closure of each state, restricted to states that consume a word or accept.
        self.reach = {len(self.steps): {len(self.steps)}}
        for state in reversed(range(len(self.steps))):
            closure = {state} if self.steps[state] != _NOTHING else set()
            self.reach[state] = closure.union(
                *(self.reach[target] for target in self.skips.get(state, ()))
            )

    def _skip_here(self, *states: int) -> None:
        for state in states:
            self.skips.setdefault(state, []).append(len(self.steps))

    def _add_wording(self, text: str, optional: bool) -> None:
        words = plain_words(text.encode())
        self.steps += words
        if not optional:
            self.mandatory.update(words)

    def _add_replaceable(self, attributes: str) -> None:
        match_attribute = re.search(r'match="([^"]*)"', attributes)
        pattern = match_attribute[1] if match_attribute else ".+"
        entry_state = len(self.steps)
        if re.fullmatch(r"[\w |-]+", pattern):
            exit_states = []
            self.steps.append(_NOTHING)
            for phrase in pattern.split("|"):
                self._skip_here(entry_state)
                self._add_wording(phrase, optional=True)
                exit_states.append(len(self.steps))
                self.steps.append(_NOTHING)
            self._skip_here(*exit_states)
        else:
            length_bound = re.fullmatch(r"\.\{\d*,(\d+)\}", pattern)
            self.steps += [_ANY] * (
                (int(length_bound[1]) + 1) // 2
                if length_bound
                else DEFAULT_WILDCARD_WORDS
            )
            self._skip_here(
                *range(
                    entry_state if re.fullmatch(pattern, "") else entry_state + 1,
                    len(self.steps),
                )
            )

    def matches(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each longest match, simulating all NFA paths in a single pass."""
        accepting_state = len(self.steps)
        first_words = {self.steps[state] for state in self.reach[0]}
        start_by_state: dict[int, int] = {}
        end_by_start: dict[int, int] = {}
        for position, word in enumerate(words):
            if word in first_words or _ANY in first_words:
                start_by_state = dict.fromkeys(self.reach[0], position) | start_by_state
            elif not start_by_state:
                continue
            next_start_by_state: dict[int, int] = {}
            for state, start in start_by_state.items():
                if self.steps[state] in (word, _ANY):
                    for target in self.reach[state + 1]:
                        next_start_by_state[target] = min(
                            start, next_start_by_state.get(target, start)
                        )
            if accepting_state in next_start_by_state:
                end_by_start[next_start_by_state.pop(accepting_state)] = position + 1
            start_by_state = next_start_by_state
        return sorted(end_by_start.items())
