SELECT * FROM current_actions WHERE action_type = ''
