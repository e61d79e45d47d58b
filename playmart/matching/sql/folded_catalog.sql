SELECT *, trim(regexp_replace(lower(artist_name), ' +', ' ', 'g'), ' ') AS folded_name,
       trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS folded_title
FROM song_catalog
