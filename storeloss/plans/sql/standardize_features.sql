-- The forecast measures as z-scores by the training visits' statistics.
SELECT
    address1, visit_date, split, ${value_rate},
    CASE WHEN stddev_pop(COLUMNS(* EXCLUDE (address1, visit_date, split, ${value_rate})))
            FILTER (split = 'train') OVER () >= 1e-9
        THEN (
            COLUMNS(* EXCLUDE (address1, visit_date, split, ${value_rate}))
            - avg(COLUMNS(* EXCLUDE (address1, visit_date, split, ${value_rate})))
                FILTER (split = 'train') OVER ()
        ) / stddev_pop(COLUMNS(* EXCLUDE (address1, visit_date, split, ${value_rate})))
            FILTER (split = 'train') OVER ()
        ELSE 0
    END
FROM forecast_input
