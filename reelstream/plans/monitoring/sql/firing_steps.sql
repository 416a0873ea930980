FROM {{alert_high_cpu}}
UNION ALL FROM {{alert_low_memory}}
UNION ALL FROM {{alert_connection_pressure}}
UNION ALL FROM {{alert_price_move}}
