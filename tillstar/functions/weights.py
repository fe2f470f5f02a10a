"""Parse product weights and assign delivery classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.numbers import abs_or_null
from tillstar.functions.text import remove_characters

# Delivery classes and their exclusive upper bounds in kilograms.
WEIGHT_CLASSES = (("Light", 2), ("Mid_Sized", 40), ("Heavy", 140))
HEAVIEST_CLASS = "Truck_Required"

_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# Captures a pack count, an amount and an optional unit. Anything after a second 'x' is ignored.
_MULTIPACK_PATTERN = rf"\A({_NUMBER})x({_NUMBER})(kg|g|ml|)(?:x|\.?\z)"


def weight_to_kg(text: Column, multiply_packs: bool = False) -> Column:
    """Convert strings such as '1.6kg', '500g', '250ml', '2 x 3kg' or '3' to kilograms.

    Unparseable values become null. Spaces and a trailing full stop are ignored, and a millilitre
    is treated as a gram. By default the pack count applies only to kilograms, so '12 x 100g'
    gives 0.1; with ``multiply_packs`` it gives 1.2.
    """
    pack_text = F.concat(
        F.when(text.contains("x"), "").otherwise("1x"), remove_characters(text, " ")
    )
    count, amount, unit = (
        F.regexp_extract(pack_text, _MULTIPACK_PATTERN, group) for group in (1, 2, 3)
    )
    count = F.nullif(abs_or_null(count.try_cast("double")), F.lit(0))
    in_grams = unit.isin("g", "ml")
    if not multiply_packs:
        # Raising to the power 0 turns the count into 1 but still propagates null if it is invalid.
        count = F.pow(count, F.when(in_grams, 0).otherwise(1))
    return abs_or_null(
        amount.try_cast("double") * count / F.when(in_grams, 1000).otherwise(1)
    )


def weight_class(kilograms: Column, keep_unknown: bool = False) -> Column:
    """Return the delivery class for a weight.

    A null weight conservatively defaults to ``HEAVIEST_CLASS``; with ``keep_unknown`` it stays null.
    """
    lighter_classes = [
        F.when(kilograms < upper_bound, name) for name, upper_bound in WEIGHT_CLASSES
    ]
    heaviest = F.lit(HEAVIEST_CLASS)
    return F.coalesce(
        *lighter_classes, F.when(kilograms >= 0, heaviest) if keep_unknown else heaviest
    )
