-- Shortest vendor lead time per store and sku.
SELECT DISTINCT store_id, sku,
       least(lead_time_in_dc, lead_time_in_transit, lead_time_on_order) AS min_lead_time,
       lead_time_in_dc, lead_time_in_transit, lead_time_on_order
FROM lead_times
