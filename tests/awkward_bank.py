"""A small, fully synthetic bank dataset with boundary values, invalid rows and malformed files."""

from math import inf, nan

ACCOUNT_ROWS = [
    (1, 1, "monthly", 930101),
    (2, 2, "weekly", 930131),
    (3, 1, "monthly", 930301),
    (4, 9, "Monthly", 931201),
    (5, 1, None, 930601),
    (6, None, "čtvrtletně", 930231),
    (7, 3, "weekly ", None),
    (8, 3, "", 101),
]

CLIENT_ROWS = [
    (10, 755301, 2),
    (11, 401130, 1),
    (12, 50101, 7),
    (13, None, None),
    (14, 605001, 1),
    (15, -755301, 1),
]

DISPOSITION_ROWS = [
    (100, 11, 1, "OWNER"),
    (101, 10, 1, "OWNER"),
    (102, 12, 1, "DISPONENT"),
    (103, 99, 2, "OWNER"),
    (104, 13, 2, "OWNER"),
    (105, None, 4, "OWNER"),
    (106, 14, 5, "owner"),
    (107, 14, None, "OWNER"),
    (108, 15, 77, "OWNER"),
    (109, 15, 6, None),
    (110, 12, 7, "OWNER"),
    (111, 12, 7, "OWNER"),
    (112, 12, 8, ""),
]

# Transaction 3 is 90 days after account opening; 4-7 are 181, 180, 91 and 90 days before the last.
TRANSACTION_ROWS = [
    (1, 1, 930101, "PRIJEM", "cash_in", 1000.0, 1000.0),
    (
        2,
        1,
        930201,
        "VYDAJ",
        "transfer_out",
        200.0,
        800.0,
        'rent; "flat"\t\\',
        "AB",
        123,
    ),
    (3, 1, 930401, "VYBER", None, 100.0, 700.0, ""),
    (4, 1, 930703, "PRIJEM", None, 900.0, 1600.0, " "),
    (5, 1, 930704, "VYDAJ", None, 100.0, 1500.0),
    (6, 1, 931001, "VYDAJ", None, 300.0, 1200.0),
    (7, 1, 931002, "PRIJEM", None, 500.0, 1700.0),
    (8, 1, 931231, "VYDAJ", None, 300.0, 1400.0),
    (9, 2, 930131, "PRIJEM", None, 400.0, 400.0),
    (10, 2, 930201, "PRIJEM", None, 200.0, 600.0),
    (11, 3, 930301, "PRIJEM", None, 100.0, 100.0),
    (12, 3, 930302, "VYDAJ", None, 200.0, -100.0),
    (13, 3, 930303, "OTHER", None, 300.0, -300.0),
    (14, 4, 931201, "PRIJEM", None, 50.0, 50.0),
    (15, 6, 930231, "PRIJEM", None, None, None),
    (16, 6, None, "PRIJEM", None, None, None),
    (17, 7, 930101, "VYDAJ ", None, 0.0, 0.1),
    (18, 7, 930501, "prijem", None, 0.125, 0.1),
    (19, 7, 19930315, None, None, 7.0, None),
    (20, 8, 930505, "VYDAJ", None, 0.1, -5.0),
    (20, 8, 930505, "VYDAJ", None, 0.1, -5.0),
    (20, 8, 930505, "VYDAJ", None, 0.1, -5.0),
    (21, 8, 930506, "VYDAJ", None, None, 5.0),
    (22, None, 930801, "PRIJEM", None, 10.0, 1.0),
    (23, None, 931201, "PRIJEM", None, 20.0, 2.0),
    (23, None, 931201, "PRIJEM", None, 20.0, 2.0),
    (24, 77, 920215, "VYBER", None, 5.0, 5.0),
]

LOAN_ROWS = [
    (1, 1, 931002, 5000.0, 12, 420.0, "A"),
    (2, 1, 931101, 900.0, 6, 150.0, "C"),
    (3, 2, 930131, None, None, None, "C"),
    (3, 2, 930131, None, None, None, "C"),
    (4, 3, 999999, 100.0, 1, 100.0, "B"),
    (4, 3, None, 100.0, 1, 100.0, "A"),
    (5, 5, 930601, 1.0, 1, 1.0, "D"),
    (6, 7, 930401, 1.0, 1, 1.0, "c"),
    (7, 7, 930402, 1.0, 1, 1.0, "B "),
    (8, None, 930101, 1.0, 1, 1.0, "D"),
    (9, 88, 930101, 1.0, 1, 1.0, None),
]

CARD_ROWS = [
    (1, 100, "classic", "940101 23:59:59"),
    (2, 101, "gold", "960101 23:59:59"),
    (2, 101, "gold", "960101 23:59:59"),
    (3, 102, "junior", "970101 00:00:00"),
    (4, 103, "gold", " 00 01 01 10:00:00"),
    (5, 103, None, "000101"),
    (6, 104, "junior", "991231 00:00:00"),
    (7, 105, "GOLD", "pending"),
    (8, 107, "classic", None),
    (9, 108, "classic", "10101"),
    (10, None, "classic", "930231 00:00:00"),
    (11, 555, "classic", "930101 00:00:00"),
]

ORDER_ROWS = [
    (1, 1, "AB", 1, 100.0, "rent"),
    (1, 1, "AB", 1, 100.0, "rent"),
    (2, 1, "CD", 2, 0.0, ""),
    (3, 2, None, None, None, " "),
    (4, None, "AB", 1, 5.0),
    (5, 66, "AB", 1, 6.0),
]

_MUNICIPALITY_COUNTS = ("1",) * 5
DISTRICT_ROWS = [
    (
        1,
        "Hill",
        "north",
        " 1500 ",
        *_MUNICIPALITY_COUNTS,
        "46.7",
        "8507",
        "1",
        "1.85",
        "132.5",
        "1",
        "-2.5",
    ),
    (
        2,
        "Dale",
        "south",
        "3000000000",
        *_MUNICIPALITY_COUNTS,
        "4,7",
        "",
        "1",
        "?",
        "n/a",
        "1",
        "NaN",
    ),
    (3, None, None, "1e3", *_MUNICIPALITY_COUNTS, ".5", "Infinity", "1", "7d"),
]

_HEADER = "trans_id;account_id;date;type;operation;amount;balance;k_symbol;bank;account"
FILE_ROWS = [
    (
        1,
        "trans.csv",
        f"{_HEADER}\n30;1;940105;PRIJEM;;10.5;1410.5;;;\n14;2;930210;VYDAJ;;1;2;;;",
    ),
    (
        5,
        "trans.csv",
        '\ufeff\r\n"AMOUNT";Trans_Id;branch;k_symbol;account_id;date\r\n'
        '7.25;14;x;"say ""hi""; bye\\";2;930211\r\n\r\n'
        '8.00;14;x; padded ;2;930212\r\n"";31;;"";;\r\n',
    ),
    (
        3,
        "trans.csv",
        "trans_id;amount;k_symbol\n32;1,5;a\n32;?;a\n32;1e3;a\n32;+1;a\n32;1.;a\n32; 1;a\n1.0;1;a\n"
        '9223372036854775808;1;a\n32;1\n32;1;a;b\n32;1;"open\n32;1;"a"b\n32;1;a"b\n \n'
        "trans_id;amount;k_symbol\n;1;no id\n8;-0.5;žluť\n8;-0.5;žluť\n",
    ),
    (6, "trans.csv", None),
    (7, "trans.csv", ""),
    (8, "loan.csv", "loan_id;status;note\n"),
    (9, "district.csv", "A1;A2;A13\n4;Moor;?\nx;Fen;1.5\n"),
    (10, "order.csv", "order_id;amount\n9;12.50\n9;12.50"),
    (11, "TRANS.CSV", f"{_HEADER}\n40;1;940105;PRIJEM;;1;1;;;"),
]

_ZERO_ATTRIBUTIONS = [0.0] * 24
_MIXED_ATTRIBUTIONS = [0.2, -0.9, 0.5, 0.03125, -0.5] + [0.0] * 19
CAMPAIGN_ROWS = [
    (1, 0.1, 0.4, _MIXED_ATTRIBUTIONS, 0),
    (2, 0.4, 0.7, _ZERO_ATTRIBUTIONS, 0),
    (3, 0.35, 0.70001, [-value for value in _MIXED_ATTRIBUTIONS], 1),
    (4, 0.8, 1.0, [0.03125, -0.09375] + _ZERO_ATTRIBUTIONS[2:], 1),
    (5, 0.4, 0.0, None, 1),
    (6, 0.4, 0.7, _ZERO_ATTRIBUTIONS[1:], 1),
    (7, None, 0.075, [nan] + _ZERO_ATTRIBUTIONS[1:], 0),
    (8, 0.5, 0.69996, [None] + _ZERO_ATTRIBUTIONS[1:], None),
    (9, nan, None, [-inf] + _ZERO_ATTRIBUTIONS[1:], 1),
    (10, -inf, nan, _ZERO_ATTRIBUTIONS + [1.0], 0),
    (11, 1.5, -0.0005, _MIXED_ATTRIBUTIONS, 0),
    (12, 0.0, 1.001, [], 1),
    (13, 1.0, -0.001, _MIXED_ATTRIBUTIONS, 1),
    (14, 0.2, 0.29, _MIXED_ATTRIBUTIONS, 2),
    (77, 0.2, 0.57, _MIXED_ATTRIBUTIONS, 0),
]

TREE_NODE_ROWS = [
    (1, 0, 1, "numeric", "avg_balance", 500.0, [], 10, 0.0),
    (2, 0, 2, "category", "gender", 0.0, ["M"], 6, 0.0),
    (3, 0, 3, "leaf", "", 0.0, [], 4, 2.0),
    (4, 0, 4, "leaf", "", 0.0, [], 2, -1.0),
    (5, 0, 5, "numeric", "avg_balance", 0.0, [], 4, 0.0),
    (6, 0, 10, "leaf", "", 0.0, [], 1, 1.5),
    (7, 0, 11, "leaf", "", 0.0, [], 3, -0.25),
    (8, 1, 1, "leaf", "", 0.0, [], 10, 0.125),
    (9, 2, 1, "numeric", "has_card", 0.5, [], 10, 0.0),
    (10, 2, 2, "leaf", "", 0.0, [], 7, -0.1),
    (11, 2, 3, "leaf", "", 0.0, [], 3, 0.3),
]

TABLES = {
    "bank_account": ACCOUNT_ROWS,
    "bank_client": CLIENT_ROWS,
    "bank_disp": DISPOSITION_ROWS,
    "bank_trans": TRANSACTION_ROWS,
    "bank_loan": LOAN_ROWS,
    "bank_card": CARD_ROWS,
    "bank_district": DISTRICT_ROWS,
    "bank_order": ORDER_ROWS,
    "bank_file": FILE_ROWS,
    "past_campaign": CAMPAIGN_ROWS,
    "tree_node": TREE_NODE_ROWS,
}
