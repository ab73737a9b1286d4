-- The non-blank texts in the list $1, stripped.
list_filter(list_transform($1, lambda part: @strip(part)), lambda part: part <> '')
