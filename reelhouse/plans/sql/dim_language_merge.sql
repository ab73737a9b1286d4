SELECT language_code, id, rank() OVER (ORDER BY id) AS key_order, added_on FROM @merged_languages
