-- Every source line with the list of its unquoted fields.
SELECT *,
       [
           if(
               field[2] = '"',
               replace(regexp_extract(field, '^,"((?:[^"]|"")*)', 1), '""', '"')
                   || regexp_replace(field, '^,"(?:[^"]|"")*"?', ''),
               field[2:]
           )
           FOR field IN regexp_extract_all(',' || line_text, ',(?:"(?:[^"]|"")*"?)?[^,]*')
       ] AS fields
FROM source_lines
