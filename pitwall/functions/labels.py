"""Column expressions for session codes, position change categories and chart labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes for the two session types that are loaded.
RACE = "R"
QUALIFYING = "Q"

# Position changes larger than this threshold are classified as major.
MINOR_POSITION_CHANGE = 5

# Chart label abbreviations (applied in order) and maximum name widths in characters.
RACE_NAME_SHORT_FORMS = (("Grand Prix", "GP"), ("Saudi Arabian", "Saudi"))
RACE_NAME_WIDTH = 20
TEAM_NAME_WIDTH = 12


def session_code(name: Column) -> Column:
    """Map a session name to 'R' or 'Q', defaulting to its first three characters in uppercase."""
    return (
        F.when(name == "Race", RACE)
        .when(name == "Qualifying", QUALIFYING)
        .otherwise(F.upper(F.substring(name, 1, 3)))
    )


def classify_position_change(gain_col: str) -> Column:
    """Bucket the positions gained from start to finish into five categories."""
    positions_gained = F.col(gain_col)
    return (
        F.when(positions_gained > MINOR_POSITION_CHANGE, "major_gain")
        .when(positions_gained > 0, "minor_gain")
        .when(positions_gained == 0, "no_change")
        .when(positions_gained >= -MINOR_POSITION_CHANGE, "minor_loss")
        .when(positions_gained < -MINOR_POSITION_CHANGE, "major_loss")
    )


def axis_label(driver_code_col: str, team_col: str, race_name_col: str) -> Column:
    """Build a bar label with the driver and team, and the short race name on a second line."""
    short_name = F.col(race_name_col)
    for long_form, short_form in RACE_NAME_SHORT_FORMS:
        short_name = F.replace(short_name, F.lit(long_form), F.lit(short_form))
    return F.concat(
        driver_code_col,
        F.lit(" ("),
        F.substring(team_col, 1, TEAM_NAME_WIDTH),
        F.lit(")\n"),
        F.substring(short_name, 1, RACE_NAME_WIDTH),
    )


def value_label(gain_col: str, grid_col: str, position_col: str) -> Column:
    """Format a position change as '+7 (P9 → P2)'. Zero has no sign."""
    sign = F.when(F.col(gain_col) > 0, "+").otherwise("")
    return F.concat(
        sign, gain_col, F.lit(" (P"), grid_col, F.lit(" → P"), position_col, F.lit(")")
    )
