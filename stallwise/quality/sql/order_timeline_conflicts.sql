SELECT order_id, order_status, conflict
FROM (
    SELECT
        order_id,
        order_status,
        order_approved_at < order_purchase_timestamp AS approved_before_purchase,
        order_delivered_carrier_date < order_purchase_timestamp AS shipped_before_purchase,
        date_diff('day', order_purchase_timestamp, order_estimated_delivery_date) < 0 AS promised_before_purchase,
        order_delivered_customer_date < order_purchase_timestamp AS received_before_purchase,
        order_delivered_customer_date < order_delivered_carrier_date AS received_before_shipping,
        order_status = 'delivered' AND order_delivered_customer_date IS NULL AS delivered_without_receipt,
        (order_status IS DISTINCT FROM 'delivered') AND order_delivered_customer_date IS NOT NULL
            AS received_but_not_delivered,
        order_status = 'shipped' AND order_delivered_carrier_date IS NULL AS shipped_without_carrier_date
    FROM clean_orders
) UNPIVOT (applies FOR conflict IN (COLUMNS(* EXCLUDE (order_id, order_status))))
WHERE applies
