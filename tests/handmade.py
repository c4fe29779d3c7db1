"""Small hand-made tables written as a table folder, so the queries that take
``(spark, data_dir)`` run on them unchanged."""

from __future__ import annotations

import tempfile

from shoplens import schemas
from shoplens.sources import tables

ACTION_FIELDS = schemas.RAW_ACTIONS.fieldNames()


def action(session, user, time, *, date="2020-01-13", page=1, keyword=None, click=-1,
           click_product=-1, orders=None, order_products=None, pays=None, pay_products=None, city=1):
    return (date, user, session, page, time, keyword, click, click_product, orders,
            order_products, pays, pay_products, city)


def user(user_id, age, professional="engineer", city="Bobo", sex="male"):
    return (user_id, f"user{user_id}", f"Name {user_id}", age, professional, city, sex)


def write_tables(spark, **rows) -> str:
    """Write each keyword (a table name) as ``<folder>/<table>.parquet``."""
    folder = tempfile.mkdtemp(prefix="shoplens-handmade-")
    table_schemas = {
        tables.ACTIONS: schemas.RAW_ACTIONS,
        tables.USERS: schemas.USERS,
        tables.PRODUCTS: schemas.PRODUCTS,
        tables.AD_CLICK_LOG: schemas.AD_CLICK_LOG,
        tables.AD_BLACKLIST: schemas.AD_BLACKLIST,
        tables.PERSON: schemas.PERSON,
        tables.PROFILE_RECORDS: schemas.PROFILE_RECORDS,
    }
    for name, data in rows.items():
        spark.createDataFrame(data, table_schemas[name]).coalesce(1).write.parquet(
            tables.table_path(folder, name)
        )
    return folder


# The worked example: users 1 (age 20), 2 (age 50) and 3 (age 19); user 9
# does not exist. The task covers 2020-01-13 and ages 20 to 50.
EXAMPLE_USERS = [user(1, 20), user(2, 50, sex="female"), user(3, 19)]
EXAMPLE_ACTIONS = [
    action("s1", 1, "2020-01-13 2:0:6", keyword="MacBook"),
    action("s1", 1, "2020-01-13 02:00:07", keyword="Book"),
    action("s1", 1, "2020-01-13 02:00:08", click=30),
    action("s1", 1, "2020-01-13 02:00:09", click=30),
    action("s1", 1, "2020-01-13 02:00:10", click=51),
    action("s2", 2, "2020-01-13 02:10:00", orders="30,7"),
    action("s2", 2, "2020-01-13 02:40:00", pays="7,99"),
    action("s3", 1, "2020-01-13 03:00:00", click=7),
    action("s4", 3, "2020-01-13 04:00:00", click=99),
    action("s5", 9, "2020-01-13 05:00:00", click=99),
    action("s6", 2, "2020-01-14 01:00:00", date="2020-01-14", click=99),
]
EXAMPLE_TASK = '{"startDate": "2020-01-13", "endDate": "2020-01-13", "startAge": 20, "endAge": 50}'
