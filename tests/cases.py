"""Small matching cases with known results.

An order is "id time side quantity price" and a trade is
"match_id first_id time quantity price"; rows are separated by ";" and "-"
means none. "null" stands for a missing value. Every order has the same
user name, which never matters.

The G cases are worked examples of a first run, a run against a book, and
the best incoming price winning; their times are offset by G_EPOCH. The E
cases each isolate one rule.
"""

G_EPOCH = 1623239000

G1_BATCH = (
    "1 770 SELL 72 1550; 2 771 BUY 8 148; 3 772 SELL 24 6612; 4 773 SELL 98 435; 5 774 BUY 72 5039; "
    "6 775 SELL 75 6356; 7 776 BUY 38 7957; 8 777 BUY 51 218; 9 778 SELL 29 204; 10 779 BUY 89 7596; "
    "11 780 BUY 70 2351; 12 781 SELL 89 4352; 13 782 SELL 98 8302; 14 783 BUY 56 8771; 15 784 BUY 83 737; "
    "16 785 SELL 15 61; 17 786 BUY 62 4381; 18 787 BUY 33 5843; 19 788 BUY 20 5255; 20 789 SELL 68 4260"
)
G1_NEXT = "2 3 4 6 7 8 9 11 13 14 15 16 17 18 19 20"
G2_BATCH = (
    "21 790 BUY 98 8312; 22 792 BUY 98 8300; 23 793 SELL 38 8000; 24 794 BUY 100 9000; "
    "25 795 BUY 38 8500; 26 796 SELL 38 8600; 27 796 SELL 38 8650"
)
G34_BOOK = "15 784 BUY 83 737; 6 775 SELL 75 6356; 3 772 SELL 24 6612; 18 787 SELL 33 5843"
G3_BATCH = (
    "20 900 SELL 83 737; 21 901 SELL 75 6356; 22 902 BUY 24 6630; 23 903 BUY 33 5840; "
    "24 904 SELL 83 730; 25 905 BUY 24 6620"
)
G34_TRADES = "24 15 904 83 737; 22 3 902 24 6612; 23 18 903 33 5843"

# name: (book, batch, trades, next book ids, times offset by G_EPOCH)
CASES = {
    "G1": ("-", G1_BATCH, "5 1 774 72 1550; 12 10 781 89 7596", G1_NEXT, True),
    "G2": (
        "G1_NEXT",
        G2_BATCH,
        "23 7 793 38 7957; 21 4 790 98 435; 22 13 792 98 8302; 26 25 796 38 8500",
        "2 3 6 8 9 11 14 15 16 17 18 19 20 24 27",
        True,
    ),
    "G3": (G34_BOOK, G3_BATCH, G34_TRADES, "6 20 21 25", True),
    "G4": (G34_BOOK, G3_BATCH.replace("23 903 BUY 33 5840", "23 903 BUY 33 5843"), G34_TRADES, "6 20 21 25", True),
    "E1": ("1 1 SELL 5 90; 2 2 SELL 5 10", "3 3 BUY 5 95", "3 1 3 5 90", "2", False),
    "E2": ("1 1 BUY 5 50", "2 2 SELL 5 40; 3 3 SELL 5 40", "3 1 3 5 50", "2", False),
    "E3": ("-", "1 1 SELL 5 50; 2 2 BUY 5 60; 3 3 BUY 5 70", "2 1 2 5 50", "3", False),
    "E4": ("1 1 SELL 5 50", "2 2 BUY 5 60; 3 3 BUY 5 70", "3 1 3 5 50", "2", False),
    "E5": ("1 9 BUY 5 50", "2 2 SELL 5 40", "1 2 9 5 50", "-", False),
    "E6": ("1 1 BUY 5 50; 2 2 SELL 5 40", "-", "-", "1 2", False),
    "E7": ("1 1 BUY 10 50", "2 2 SELL 5 40; 3 3 SELL 5 40", "-", "1 2 3", False),
    "E8": ("1 4 SELL 5 40", "2 4 BUY 5 50; 3 4 SELL 6 40; 4 4 BUY 6 50", "2 1 4 5 40; 3 4 4 6 50", "-", False),
    "E9": ("-", "1 1 BUY 5 50; 10 2 SELL 5 40; 9 2 SELL 5 40", "9 1 2 5 50", "10", False),
    "E10": ("1 1 BUY 5 50", "2 2 sell 5 40; 3 3 BUY null 50; 4 4 SELL null 40", "-", "1 2 3 4", False),
    "E11": (
        "1 1 BUY 5 50; 2 2 SELL 6 60",
        "3 3 SELL 5 null; 4 4 SELL 5 10; 5 5 BUY 6 10; 6 6 BUY 6 null",
        "3 1 3 5 50; 5 2 5 6 60",
        "4 6",
        False,
    ),
    "E12": ("1 1 BUY 5 50", "2 2 SELL 5 40", "2 1 2 5 50", "-", False),
}

# With the "earliest" tie rule, the older of two equal incoming prices trades.
EARLIEST_E2 = ("1 1 BUY 5 50", "2 2 SELL 5 40; 3 3 SELL 5 40", "2 1 2 5 50", "3", False)


def _val(tok, offset=0):
    return None if tok == "null" else int(tok) + offset


def parse_orders(text, offset_times=False):
    if text.strip() == "-":
        return []
    out = []
    for row in text.split(";"):
        oid, t, side, qty, price = row.split()
        out.append(
            (oid, "trader", _val(t, G_EPOCH if offset_times else 0), side, _val(qty), _val(price))
        )
    return out


def parse_trades(text, offset_times=False):
    if text.strip() == "-":
        return []
    out = []
    for row in text.split(";"):
        m, f, t, q, p = row.split()
        out.append((m, f, _val(t, G_EPOCH if offset_times else 0), _val(q), _val(p)))
    return out


def parse_ids(text):
    return [] if text.strip() == "-" else text.split()
