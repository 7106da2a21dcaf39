"""Scoring expressions: match outcome, odds-weighted points, participation.

All arithmetic is exact: points round a decimal price half up, and the
participation percentage and eligibility use integer arithmetic so that, for
example, 23 of 80 shows 28.8 (doubles would give 28.7).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline import rules


def outcome(home_score: Column, away_score: Column) -> Column:
    """H when the home side scored more, A when fewer, else D (also with a null score)."""
    return (
        F.when(home_score > away_score, F.lit("H"))
        .when(home_score < away_score, F.lit("A"))
        .otherwise(F.lit("D"))
    )


def price_points(price: Column) -> Column:
    """Twice ``price`` rounded half up, clamped to the points floor and ceiling (null stays null)."""
    doubled = F.round(price * F.lit(rules.POINTS_MULTIPLIER), 0)
    clamped = F.least(F.greatest(doubled, F.lit(rules.POINTS_FLOOR)), F.lit(rules.POINTS_CEILING))
    return F.when(price.isNotNull(), clamped.cast("int"))


def flat_points(pick: Column) -> Column:
    """Points for a correct pick whose outcome has no price."""
    return F.when(pick == "D", F.lit(rules.FLAT_DRAW_POINTS)).otherwise(F.lit(rules.FLAT_WIN_POINTS))


def picked_price(pick: Column, home: Column, draw: Column, away: Column) -> Column:
    """The price of the outcome that was picked."""
    return F.when(pick == "H", home).when(pick == "D", draw).when(pick == "A", away)


def winning_points(pick: Column, home: Column, draw: Column, away: Column) -> Column:
    """Points that a pick of H, D or A earns if it comes true, by its final price or without one."""
    return F.coalesce(price_points(picked_price(pick, home, draw, away)), flat_points(pick))


def pick_points(pick: Column, home_score: Column, away_score: Column,
                home_odds: Column, draw_odds: Column, away_odds: Column) -> Column:
    """Points one pick earns on a finished fixture (0 for a miss or a missing score)."""
    result = outcome(home_score, away_score)
    earned = winning_points(pick, home_odds, draw_odds, away_odds)
    scored = pick.isNotNull() & home_score.isNotNull() & away_score.isNotNull() & (pick == result)
    return F.when(scored, earned).otherwise(F.lit(0)).cast("int")


def participation_pct(predicted: Column, completed: Column) -> Column:
    """100 * predicted / completed rounded half up to one decimal; 100.0 with none completed."""
    tenths = F.floor((F.lit(2000) * predicted + completed) / (F.lit(2) * completed))
    return F.when(completed == 0, F.lit(100.0)).otherwise(tenths.cast("double") / F.lit(10.0))


def is_eligible(predicted: Column, completed: Column) -> Column:
    """Predicted at least 75 % of the completed fixtures, judged before rounding."""
    return (completed == 0) | (
        F.lit(rules.ELIGIBLE_DENOMINATOR) * predicted >= F.lit(rules.ELIGIBLE_NUMERATOR) * completed
    )
