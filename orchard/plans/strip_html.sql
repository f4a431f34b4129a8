SELECT page_id,
  regexp_replace(
    regexp_replace(
      regexp_replace(
        regexp_replace(
          regexp_replace(
            regexp_replace(html, '(?is)<script.*?</script>', '', 'g'),
          '(?is)<style.*?</style>', '', 'g'),
        '(?i)<br\s*/?>|<p\s[^>]*>', chr(13) || chr(10), 'g'),
      '<[^>]+>', '', 'g'),
    '[#-]', '', 'g'),
  '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS text
FROM pages
