-- Uses: concat_items
SELECT *, if(item_count = 1, titles, format('({}): [{}]; [{}]', item_count, amounts, titles)) AS memo FROM concat_items
