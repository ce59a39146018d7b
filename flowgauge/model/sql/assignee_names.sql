SELECT model.*, assignee_name
FROM {{delivery_model}} model
LEFT JOIN assignees USING (assignee_id)
