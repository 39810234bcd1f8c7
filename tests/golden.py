"""A small invented sales delivery with hand-checked expected values.

All rows are made up for the tests. They cover a half-cent rounding tie,
padded and quoted fields, a doubled quote, a price that rounds on cast,
excluded statuses, a NULL region, a NULL status and a negative quantity.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

HEADER = (
    "order_id,order_date,customer_id,product_name,category,quantity,unit_price,"
    "discount_pct,payment_method,region,order_status"
)

LINES = [
    'A1,2024-01-05,C1," Desk Lamp ",Home & Kitchen,2,19.99,10,Cash,North,Completed',
    'A2,2024-01-05,C2,"Pan, 12"" wide","Home & Kitchen ",1,0.25,50," PayPal"," North"," completed "',
    "A3,2024-01-05,C1,Atlas,Books,3,12.50,0,Credit Card,South,COMPLETED",
    "A4,2024-01-06,C3,Racket,Sports,1,80.00,30,Debit Card,East,Cancelled",
    "A5,2024-01-06,C4,Scarf,Clothing,4,1.005,5,Bank Transfer,West,Returned",
    "A6,2024-01-06,C5,Cable,Electronics,5,3.10,0,Cash,Central,Pending",
    "A7,2024-01-07,C6,Atlas,Books,1,12.50,0,Cash,,Completed",
    "A8,2024-01-07,C7,Atlas,Books,1,12.50,0,Cash,South,",
    "A9,2024-01-07,,Cable,Electronics,-1,3.10,0,Cash,North,Completed",
]

# order_id -> (gross_amount, net_amount, order_status)
SILVER = {
    "A1": (D("39.98"), D("35.98"), "COMPLETED"),
    "A2": (D("0.25"), D("0.13"), "COMPLETED"),
    "A3": (D("37.50"), D("37.50"), "COMPLETED"),
    "A4": (D("80.00"), D("56.00"), "CANCELLED"),
    "A5": (D("4.04"), D("3.84"), "RETURNED"),
    "A6": (D("15.50"), D("15.50"), "PENDING"),
    "A7": (D("12.50"), D("12.50"), "COMPLETED"),
    "A8": (D("12.50"), D("12.50"), None),
    "A9": (D("-3.10"), D("-3.10"), "COMPLETED"),
}

GOLD = {
    (dt.date(2024, 1, 5), "North", "Home & Kitchen"): (2, 3, D("40.23"), D("36.11"), D("18.06")),
    (dt.date(2024, 1, 5), "South", "Books"): (1, 3, D("37.50"), D("37.50"), D("37.50")),
    (dt.date(2024, 1, 7), None, "Books"): (1, 1, D("12.50"), D("12.50"), D("12.50")),
    (dt.date(2024, 1, 7), "North", "Electronics"): (1, -1, D("-3.10"), D("-3.10"), D("-3.10")),
}


def write_csv(folder: str, name: str = "sales_20240107_0001.csv", lines=None, header: str = HEADER) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.writelines(line + "\n" for line in [header, *(LINES if lines is None else lines)])
    return path
