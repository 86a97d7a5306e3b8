WITH states AS (
  SELECT *, lag(state, 1, 'OK') OVER (PARTITION BY rule ORDER BY period_start) AS before FROM {alarm_states}
)
SELECT rule, period_start, state AS kind, value FROM states WHERE state <> before
