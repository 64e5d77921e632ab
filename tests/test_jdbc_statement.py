"""The JDBC merge statement carries both seq guards (no database is started)."""

from changeyard.sinks.jdbc import merge_statement


def test_merge_statement_guards_each_side():
    sql = merge_statement("orders", "orders_staging")
    assert sql.startswith("MERGE INTO orders t USING orders_staging s ON t.order_id = s.order_id")
    assert "amount = CASE WHEN s._last_seq > t._last_seq THEN s.amount ELSE t.amount END" in sql
    assert "customer_id = CASE WHEN s._first_seq < t._first_seq THEN s.customer_id ELSE t.customer_id END" in sql
    assert "WHEN NOT MATCHED THEN INSERT (order_id, customer_id" in sql
