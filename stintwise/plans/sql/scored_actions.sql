SELECT *, CASE WHEN shot_result = 'Made' THEN coalesce(shot_value, 0) ELSE 0 END AS points
FROM current_actions
