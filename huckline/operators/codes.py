"""Event codes of the league's play-by-play service, and field constants.

Each team's log records the game from its own viewpoint: its offence attacks
+y, the goal line is y = 100 and the end zone runs from 100 to 120.
"""

# Point starts: the team starts the point on defence (1) or offence (2).
START_ON_DEFENSE = 1
START_ON_OFFENSE = 2
POINT_STARTS = (1, 2)
# Mid-point line changes.
LINE_CHANGES = (3, 5, 25)
LINE_EVENTS = (1, 2, 3, 5, 25)
# Pulls: in bounds, out of bounds, offside.
PULL_IN_BOUNDS = 7
PULL_OUT_OF_BOUNDS = 8
PULLS = (7, 8, 9)
# Defence: our block, our callahan (a block that is also a goal).
BLOCK = 11
CALLAHAN_CAUGHT = 12
# Opponent throwaway and opponent stall, then opponent scored.
THEIR_TURNOVERS = (13, 14)
THEY_SCORED = 15
# Our throws: completion, goal, drop, throwaway, callahan thrown, stall.
COMPLETION = 18
GOAL = 19
DROP = 20
THROWAWAY = 22
CALLAHAN_THROWN = 23
STALL = 24
THROWS = (18, 19, 20, 22, 23, 24)
COMPLETIONS = (18, 19)
# Period ends.
PERIOD_ENDS = (28, 29, 30, 31, 32, 33)
# Known codes that change nothing (timeouts, penalties, the dropped pull, ...).
NO_EFFECT = (4, 6, 10, 16, 17, 21, 34, 35)
# Every code the service defines.
KNOWN_CODES = tuple(range(1, 26)) + tuple(range(28, 36))

# A point is won by us on 12 or 19 and by them on 15 or 23.
WE_SCORE = (12, 19)
THEY_SCORE = (15, 23)
POINT_CLOSERS = WE_SCORE + THEY_SCORE + PERIOD_ENDS

# Phase markers for line changes: offence after 2, 11, 13, 14; defence after
# 1, 20, 22, 23, 24. Completions do not change the phase.
OFFENSE_MARKERS = (2, 11, 13, 14)
DEFENSE_MARKERS = (1, 20, 22, 23, 24)

# Field and clock constants.
GOAL_LINE_Y = 100.0
HUCK_YARDS = 40.0
PERIOD_SECONDS = 720
THROW_TYPES = ("pass", "dump", "swing", "huck")
