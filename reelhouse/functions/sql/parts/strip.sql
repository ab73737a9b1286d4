-- The text $1 without outer white space.
regexp_replace($1, '^[\pZ\t-\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t-\r\x{85}\x{1c}-\x{1f}]+$', '', 'g')
