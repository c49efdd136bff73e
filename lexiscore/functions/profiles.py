"""Scoring profiles: which word list a job reads and how it turns matches into a decision.

=========  ===========  ============  ===========  ========  ===================  =========
profile    word list    value         digit        fallback  decision             truth
                                      tokens
=========  ===========  ============  ===========  ========  ===================  =========
bing       polarity     0/1 polarity  kept         0.5       1 if score > 0.5     label
afinn      graded       0/1 sign      dropped      0.5       1 if score > 0.5     label
nrc        emotion      0/1 per tag   dropped      0.5       1 if score > 0.5     label
ordinal    graded       0-5 stars     dropped      2.5       ceiling(score)       rating
=========  ===========  ============  ===========  ========  ===================  =========

A review's score is the mean value over every word-list row matched by one of
its content tokens (a token matching k rows counts k times); a review with
content tokens but no match gets the fallback.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexiscore.functions.recode import emotion_binary, graded_scale, graded_sign, polarity_binary


@dataclass(frozen=True)
class Profile:
    name: str
    lexicon: str  # 'polarity', 'graded' or 'emotion'
    lexicon_column: str  # column of the word list the recode reads
    recode: Callable[[Column], Column]
    drop_digits: bool
    fallback: float
    ordinal: bool

    def value(self) -> Column:
        """Recoded value of one word-list row."""
        return self.recode(F.col(self.lexicon_column))

    def predict(self, score: Column) -> Column:
        if self.ordinal:
            return F.ceil(score).cast("int")
        return F.when(score > F.lit(0.5), F.lit(1)).when(score.isNotNull(), F.lit(0)).cast("int")

    def truth(self, rating: Column, label: Column) -> Column:
        return rating if self.ordinal else label


BING = Profile("bing", "polarity", "sentiment", polarity_binary, False, 0.5, False)
AFINN = Profile("afinn", "graded", "value", graded_sign, True, 0.5, False)
NRC = Profile("nrc", "emotion", "sentiment", emotion_binary, True, 0.5, False)
ORDINAL = Profile("ordinal", "graded", "value", graded_scale, True, 2.5, True)

PROFILES: dict[str, Profile] = {p.name: p for p in (BING, AFINN, NRC, ORDINAL)}
BINARY_PROFILES = (BING, AFINN, NRC)
ALL_PROFILES = (BING, AFINN, NRC, ORDINAL)
