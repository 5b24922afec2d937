"""Text preprocessing for language-model training: filtering, deduplication, mixing and packing.

This package depends on tillbook's shared helpers. Nothing else in tillbook imports it.

Each operator reads only the columns listed in its docstring and is unaffected by other columns, whatever their names.
Operators return one row per input row unless documented otherwise, and no rows for empty input.
"""
