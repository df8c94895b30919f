"""Column expressions shared by the operators and analyses."""

from kitchenledger.functions.lists import effective_recipe, has_change
from kitchenledger.functions.money import (cents, courier_pay, extras_fee, line_price)
from kitchenledger.functions.text import (id_list, is_missing, leading_decimal, leading_whole,
                                          present_text, squeeze_spaces, wall_clock)
from kitchenledger.functions.time import (hour_label, period_start, weekday, whole_minutes,
                                          whole_seconds)

__all__ = [
    "cents", "courier_pay", "effective_recipe", "extras_fee", "has_change", "hour_label",
    "id_list",
    "is_missing", "leading_decimal", "leading_whole", "line_price", "period_start",
    "present_text", "squeeze_spaces", "wall_clock", "weekday",
    "whole_minutes", "whole_seconds",
]
