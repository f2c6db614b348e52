"""The three seven-row sample inputs (times, categories, cities and flags as in the samples).

Names, card numbers and other unnamed fields are made up for the tests.
"""

_ROWS = [
    # time, category, G1 city, G1 flag, G2 city, G2 flag, G3 city, G3 state, G3 flag
    ("2019-01-01 00:00:18", "misc_net", "Moravian Falls", "0", "Moravian Falls", "0", "Moravian Falls", "NC", "1"),
    ("2019-01-01 00:00:44", "grocery_pos", "Orient", "1", "Orient", "1", "Orient", "WA", "1"),
    ("2019-01-01 00:00:51", "entertainment", "Malad City", "1", "Malad City", "1", "Malad City", "ID", "1"),
    ("2020-06-21 12:12:32", "food_dining", "High Rolls Mountain Park", "0", "Manderson", "0", "Manderson", "SD", "1"),
    ("2020-06-21 12:13:36", "food_dining", "Manderson", "1", "Manderson", "1", "Sula", "MT", "1"),
    ("2020-06-21 12:13:37", "food_dining", "Sula", "1", "Sula", "1", "Sula", "NV", "1"),
    ("2019-01-01 00:00:18", "misc_net", "Moravian Falls", "1", "Manderson", "1", "Manderson", "SD", "1"),
]

G1_CATEGORY_COUNTS = [("entertainment", 1), ("food_dining", 2), ("grocery_pos", 1), ("misc_net", 1)]
G2_MONTH_CITY_COUNTS = [
    ("2019-01", "Malad City", 1),
    ("2019-01", "Manderson", 1),
    ("2019-01", "Orient", 1),
    ("2020-06", "Manderson", 1),
    ("2020-06", "Sula", 1),
]
G3_MONTH_CITY_COUNTS = [
    ("2019-01", "Malad City", 1),
    ("2019-01", "Manderson", 1),
    ("2019-01", "Moravian Falls", 1),
    ("2019-01", "Orient", 1),
    ("2020-06", "Manderson", 1),
    ("2020-06", "Sula", 2),
]


def write_text(path: str, lines: list[str], final_newline: bool = False) -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + ("\n" if final_newline else ""))
