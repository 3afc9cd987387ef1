"""Queries over raw payment transactions.

Rows are not deduplicated, amounts are summed without currency conversion, and rows with a null
`user_id` form one group.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartlake.functions.money import exact_mean, to_money, cast_decimals_to_double
from cartlake.functions.times import epoch_seconds
from cartlake.operators.joins import join_dimension, find_unreferenced_rows
from cartlake.operators.windows import SlicedWindow
from cartlake.plans.shop import read_users
from cartlake.sources.tables import ROW_ID, read_table


def read_transactions(
    spark: SparkSession, data_dir: str, with_row_id: bool = False
) -> DataFrame:
    """Read raw transactions from all daily files, without the `file_date` column."""
    return read_table(spark, data_dir, "daily_transactions", with_row_id).drop(
        "file_date"
    )


def distinct_transaction_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (transaction ID, amount) pairs; a repeated ID means the amount changed."""
    pairs = read_transactions(spark, data_dir).selectExpr(
        "transaction_id AS tr_id", "amount"
    )
    return pairs.distinct()


DISTINCT_TRANSACTION_AMOUNTS_SQL = """
SELECT DISTINCT transaction_id AS tr_id, amount FROM daily_transactions
"""


def transactions_compound_filter(
    spark: SparkSession, data_dir: str, user_id: int = 1, until: date = date(2024, 1, 5)
) -> DataFrame:
    """Return positive transactions for `user_id`, plus all transactions up to `until`.

    The cutoff is 00:00:00 on `until`, inclusive.
    """
    return read_transactions(spark, data_dir).filter(
        ((col("user_id") == user_id) & (col("amount") > 0))
        | (col("event_time") <= lit(until).cast("timestamp_ntz"))
    )


TRANSACTIONS_COMPOUND_FILTER_SQL = """
SELECT * EXCLUDE (file_date) FROM daily_transactions
WHERE (user_id = 1 AND amount > 0) OR event_time <= TIMESTAMP '2024-01-05 00:00:00'
"""


def transactions_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction a global `row_no`, ordered by user and then descending event time."""
    transactions = read_transactions(spark, data_dir, with_row_id=True)
    sort_keys = [
        "user_id",
        -epoch_seconds("event_time"),
        "transaction_id",
        "amount",
        "currency",
    ]
    numbered = SlicedWindow.over(
        transactions, [], [*sort_keys, ROW_ID]
    ).with_row_number("row_no")
    return numbered.result().select("row_no", *transactions.columns).drop(ROW_ID)


TRANSACTIONS_SORTED_SQL = """
SELECT row_number() OVER (
           ORDER BY user_id NULLS LAST, event_time DESC, transaction_id NULLS LAST,
                    amount NULLS LAST, currency
       ) AS row_no, * EXCLUDE (file_date)
FROM daily_transactions
"""


def latest_transactions(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the `k` most recent transactions of known users, with the user's name."""
    return spark.sql(
        """
        WITH known AS (SELECT DISTINCT user_id, name FROM {users})
        SELECT event_time, transaction_id, known.user_id, amount, currency, name
        FROM {transactions} AS paid, known
        WHERE paid.user_id = known.user_id
        ORDER BY 1 DESC, 2 NULLS LAST, 3, 4 NULLS LAST, 5
        """,
        users=read_table(spark, data_dir, "shop_users"),
        transactions=read_transactions(spark, data_dir),
    ).limit(k)


LATEST_TRANSACTIONS_SQL = """
SELECT event_time, transaction_id, user_id, amount, currency, name
FROM daily_transactions JOIN (SELECT DISTINCT * FROM shop_users) USING (user_id)
ORDER BY event_time DESC, transaction_id NULLS LAST, user_id, amount NULLS LAST, currency
LIMIT 100
"""


def big_spenders(
    spark: SparkSession, data_dir: str, threshold: float = 200
) -> DataFrame:
    """Sum and average non-negative amounts per user, keeping totals above `threshold`."""
    amount = to_money("amount")
    return cast_decimals_to_double(
        read_transactions(spark, data_dir)
        .filter("amount >= 0")
        .groupBy("user_id")
        .agg(F.sum(amount).alias("sum_amount"), exact_mean(amount).alias("avg_amount"))
        .filter(col("sum_amount") > threshold)
    )


BIG_SPENDERS_SQL = """
SELECT user_id, sum(amount::DECIMAL(18, 2))::DOUBLE AS sum_amount, avg(amount) AS avg_amount
FROM daily_transactions WHERE amount >= 0
GROUP BY ALL HAVING sum(amount::DECIMAL(18, 2)) > 200
"""


def transactions_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions of known users, enriched with the user's name and country."""
    joined = join_dimension(
        read_transactions(spark, data_dir), read_users(spark, data_dir), "user_id"
    )
    return joined.select("transaction_id", "name", "country", "amount")


TRANSACTIONS_WITH_USERS_SQL = """
SELECT transaction_id, name, country, amount
FROM daily_transactions JOIN (SELECT DISTINCT * FROM shop_users) USING (user_id)
"""


def users_without_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with no transactions, whether valid or invalid."""
    unmatched_users = find_unreferenced_rows(
        read_users(spark, data_dir), read_transactions(spark, data_dir), "user_id"
    )
    return unmatched_users.select("user_id", "name", "country", "signup_date")


USERS_WITHOUT_TRANSACTIONS_SQL = """
SELECT DISTINCT user_id, name, country, signup_date
FROM shop_users ANTI JOIN daily_transactions USING (user_id)
"""


def transaction_amount_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the user's average and the change from their previous amount.

    The change is a percentage of the current amount, and is null when that amount is zero.
    """
    transactions = read_transactions(spark, data_dir, with_row_id=True).drop("currency")
    sort_keys = ["event_time", "transaction_id", "amount", ROW_ID]
    return (
        SlicedWindow.over(transactions, ["user_id"], sort_keys)
        .with_previous("previous_amount", "amount")
        .with_group_totals(
            "of_user", total=F.sum(to_money("amount")), amounts=count("amount")
        )
        .result()
        .selectExpr(
            *("transaction_id", "user_id", "amount", "event_time"),
            "try_divide(CAST(of_user.total AS DOUBLE), of_user.amounts) AS user_avg_amount",
            "try_divide(amount - previous_amount, amount) * 100 AS percent_diff_amount",
        )
    )


TRANSACTION_AMOUNT_CHANGE_SQL = """
SELECT transaction_id, user_id, amount, event_time,
       avg(amount::DECIMAL(18, 2)) OVER (PARTITION BY user_id) AS user_avg_amount,
       (amount - lag(amount) OVER history) / nullif(amount, 0) * 100 AS percent_diff_amount
FROM daily_transactions
WINDOW history AS (
    PARTITION BY user_id ORDER BY event_time, transaction_id NULLS LAST, amount NULLS LAST
)
"""


def sum_positive_amounts_by_user(transactions: DataFrame) -> DataFrame:
    """Sum each user's positive transaction amounts into an exact decimal `sum_amount`."""
    positive_transactions = transactions.filter("amount > 0")
    return positive_transactions.groupBy("user_id").agg(
        F.sum(to_money("amount")).alias("sum_amount")
    )


def user_positive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of positive transaction amounts per user."""
    return cast_decimals_to_double(
        sum_positive_amounts_by_user(read_transactions(spark, data_dir))
    )


USER_POSITIVE_TOTALS_SQL = """
SELECT user_id, sum(amount::DECIMAL(18, 2))::DOUBLE AS sum_amount
FROM daily_transactions WHERE amount > 0 GROUP BY ALL
"""


def country_positive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum known users' positive amounts per country, pre-aggregating by user before the join."""
    user_totals = sum_positive_amounts_by_user(read_transactions(spark, data_dir))
    by_country = user_totals.join(read_users(spark, data_dir), "user_id").groupBy(
        "country"
    )
    return cast_decimals_to_double(
        by_country.agg(F.sum("sum_amount").alias("sum_amount"))
    )


COUNTRY_POSITIVE_TOTALS_SQL = """
SELECT country, sum(amount::DECIMAL(18, 2))::DOUBLE AS sum_amount
FROM daily_transactions JOIN (SELECT DISTINCT * FROM shop_users) USING (user_id)
WHERE amount > 0 GROUP BY ALL
"""
