SELECT table_name, row_count FROM (@gold_publish_rollback) WHERE moment = 'before'
