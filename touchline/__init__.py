"""touchline: a Spark-native engine for a home/draw/away football prediction contest.

The package turns match and bookmaker feeds into a fixture store, gates pick
writes against the pick lock, scores picks into an odds-weighted leaderboard
with prize eligibility, makes deterministic automatic picks for opted-in
players and selects reminder audiences. Every operator is a DataFrame-in,
DataFrame-out function; plans compose them into scheduled ticks and the
streaming module runs the same ticks over landed payloads.
"""

__all__ = ["jobs", "rules"]
