SELECT *, true AS fits FROM {{clean_cards}}
