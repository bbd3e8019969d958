"""A hand-made batch of fifteen raw invoice lines covering every reject path (made up for the tests)."""

from tillstar import sales

FILE = "inbox/edge.xlsx"

# row_seq, invoice, product, description, quantity, date, price, customer, country, expected reason
EDGE_ROWS = [
    (2, "1001", "A", "MUG", "9", "2010-12-01 08:26:00", "15", "100", "France", None),
    (3, "1001", "A", "MUG", "9", "2010-12-01 08:26:00", "15", "100", "France", "DUPLICATE"),
    (4, "1001", "A", "MUG", "50", "2010-12-01 08:26:00", "2.1", "100", "France", None),
    (5, "1002", "B", None, "2", "2010-12-05 10:00:00", "0.001", None, None, None),
    (6, "C1003", "A", "MUG RED", "-3", "2011-01-04 09:00:00", "15", "100", "France", None),
    (7, "1004", "B", "PEN", "-1", "2011-01-04 09:30:00", "0", "101", "Spain", "BAD_QUANTITY"),
    (8, "1004", "B", "PEN", "-1", "2011-01-04 09:30:00", "0", "101", "Spain", "DUPLICATE"),
    (9, "1005", "B", "PEN", "1", "2011-01-04 10:00:00", "-5", "101", "Spain", "BAD_PRICE"),
    (10, "C1006", "B", "PEN", "-1", "2011-01-04 11:00:00", "0", "101", "Spain", "BAD_PRICE"),
    (11, "1007", "B", "PEN", "abc", "2011-01-04 12:00:00", "1", "101", "Spain", "TYPE_ERROR"),
    (12, "1007", "B", "PEN", "abc", "2011-01-04 12:00:00", "1", "101", "Spain", "TYPE_ERROR"),
    (13, "1008", "B", "PEN", "1", "2011-02-30 12:00:00", "1", "101", "Spain", "TYPE_ERROR"),
    (14, "C1009", "B", "PEN", None, "2011-01-05 12:00:00", "1", "101", "Spain", "BAD_QUANTITY"),
    (15, "c1010", "D", "HAT", "2", "2011-01-06 12:00:00", "4", "102", "Spain", None),
    (16, "1011", "D", "  ", "5", "2011-01-07 12:00:00", "4", "102", "Spain", None),
]


def edge_raw(spark, rows=EDGE_ROWS, file=FILE):
    data = [(file, r[0], *r[1:9]) for r in rows]
    return spark.createDataFrame(data, sales.RAW_SCHEMA)


def expected_reasons(rows=EDGE_ROWS):
    return {r[0]: r[9] for r in rows}
