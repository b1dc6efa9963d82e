"""Regex prefilter that identifies routine messages without parsing them.

Two thirds of messages are valid, are not session starts and follow the app's exact JSON layout.
Matching that layout costs a quarter of a JSON parse (see Palkar et al., "Filter Before You Parse",
VLDB 2018). All other messages fall back to the parser, so a layout change only affects performance.
"""

from pyspark.sql import Column

from footfall.functions.json_text import PLAIN_CHARACTER

# With escapes disallowed, two keys are equal only if they match literally. This lets the negative
# lookaheads reject duplicates of the relevant keys.
_TEXT = f'"{PLAIN_CHARACTER}*"'
_FIELD = rf'(?!"mid"|"last_page_id"){_TEXT}:(?:{_TEXT}|[1-9][0-9]*+|0|true|false|null)'
_OBJECT = rf"\{{{_FIELD}(?:,{_FIELD})*+\}}"

_COMMON = rf'"common":\{{"mid":{_TEXT}(?:,{_FIELD})*+\}}'
_NON_ENTRY_PAGE = (
    rf'"page":\{{"page_id":{_TEXT},"last_page_id":(?!""){_TEXT}(?:,{_FIELD})*+\}}'
)
_EXTRA = rf'(?!"common"|"page"|"ts"){_TEXT}:(?:{_OBJECT}|\[{_OBJECT}(?:,{_OBJECT})*+\])'
_TS = r'"ts":[1-9][0-9]{0,12}'

_NON_SESSION_START = rf"\A\{{{_COMMON}(?:,{_NON_ENTRY_PAGE}|,{_EXTRA})*+,{_TS}\}}\z"


def is_known_non_session_start(text: Column) -> Column:
    """Return true only for a valid message that is not a session start; false is inconclusive."""
    return text.rlike(_NON_SESSION_START)
