"""The default headline sentiment lexicon.

The word lists, weights, negators and boosters are the values the scorers must use to give
the documented scores; they are stated here as plain text, in sorted order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positive words (62), each worth +0.4 unless overridden below.
POSITIVE_WORDS = (
    "boom booming bullish climb climbing climbs confidence cut cuts cutting deficit disruption "
    "disruptions draw drawdown embargo expanding gain gaining gains growth high higher highest jump "
    "jumping jumps optimism optimistic outage rallies rally rallying rebound rebounds record recover "
    "recovers recovery reduce reduction rise rises rising robust sanctions shortage shortfall soar "
    "soaring soars spike spikes spiking strong surge surges surging tight tighten upswing uptick"
).split()

# Negative words (68), each worth -0.4 unless overridden below.
NEGATIVE_WORDS = (
    "bearish build build-up buildup concern concerns conflict contraction crash crashes crashing "
    "crisis decline declines declining downturn drop dropping drops excess fall falling falls fear "
    "fears flood flooding glut low lower lowest overproduction oversupply plummet plummets plunge "
    "plunges pressure pressuring recession risk risks sell-off selloff sink sinking sinks slide "
    "slides sliding slowdown slowing slump slumps surplus tension tensions tumble tumbles "
    "uncertainty volatile volatility war weak weaker weakness worries worry"
).split()

# Weight overrides of the rule scorer ("collapse" is in neither list, so only it sees it).
WEIGHT_OVERRIDES = {
    **dict.fromkeys("boom booming soar soaring spike spiking surge surging".split(), 0.7),
    **dict.fromkeys("bullish rally rallying rebound record recovery".split(), 0.5),
    **dict.fromkeys("bearish crisis downturn recession sell-off selloff".split(), -0.6),
    **dict.fromkeys("collapse crash crashing plummet plunge plunges".split(), -0.7),
}

BASE_WEIGHT = 0.4

# Words that flip the word after them (dictionary) or the next two (rule scorer).
NEGATORS = "barely hardly neither never no nor not".split()

# Intensity boosters and their factors.
BOOSTERS = {
    "extremely": 2.0, "massively": 2.0, "sharply": 1.8, "significantly": 1.7, "deeply": 1.6,
    "heavily": 1.5, "strongly": 1.5, "very": 1.5, "somewhat": 0.6, "marginally": 0.5,
    "slightly": 0.5,
}

NEGATOR_FACTOR = -0.8


def _map_literal(pairs: dict) -> Column:
    keys = F.array(*[F.lit(k) for k in pairs])
    values = F.array(*[F.lit(float(v)) for v in pairs.values()])
    return F.map_from_arrays(keys, values)


@dataclass(frozen=True)
class Lexicon:
    """Word lists and weights used by the scorers; defaults are the lists above."""

    positive: tuple = tuple(POSITIVE_WORDS)
    negative: tuple = tuple(NEGATIVE_WORDS)
    negators: tuple = tuple(NEGATORS)
    boosters: dict = field(default_factory=lambda: dict(BOOSTERS))
    overrides: dict = field(default_factory=lambda: dict(WEIGHT_OVERRIDES))
    base_weight: float = BASE_WEIGHT
    negator_factor: float = NEGATOR_FACTOR

    def weights(self) -> dict:
        w = {word: self.base_weight for word in self.positive}
        w.update({word: -self.base_weight for word in self.negative})
        w.update(self.overrides)
        return w

    def polarity(self) -> dict:
        """+1 for positive words, -1 for negative ones (positive wins if a word is in both)."""
        p = {word: -1.0 for word in self.negative}
        p.update({word: 1.0 for word in self.positive})
        return p

    def modifiers(self) -> dict:
        m = dict(self.boosters)
        m.update({word: self.negator_factor for word in self.negators})
        return m

    def weight_map(self) -> Column:
        return _map_literal(self.weights())

    def polarity_map(self) -> Column:
        return _map_literal(self.polarity())

    def modifier_map(self) -> Column:
        return _map_literal(self.modifiers())

    def negator_map(self) -> Column:
        return _map_literal({word: 1.0 for word in self.negators})


DEFAULT_LEXICON = Lexicon()
